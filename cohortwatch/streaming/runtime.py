"""Helpers for starting and awaiting streaming queries.

No query uses a watermark, because rows must be counted however late they arrive. State therefore
grows with the data, and is kept in persisted logs instead of Spark's state store.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

MAX_BYTES_PER_BATCH = 8 << 30


def read_stream(
    spark: SparkSession, path: str, schema: str, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files as they appear at ``path``, in micro-batches of bounded size."""
    # The file source requires a directory or glob. Braces make a single file path a valid glob.
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(f"{parent_dir}{separator}{{{name}}}")


def start(
    rows: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    Progress is recorded in ``checkpoint_dir``. The last batch can be replayed after a restart, so
    ``process_batch`` must be idempotent. The query stops once all available data is processed,
    unless a ``trigger_interval`` such as '1 minute' is given.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = rows.writeStream.trigger(**trigger).foreachBatch(
        lambda batch, _: process_batch(batch)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()


def await_termination(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
