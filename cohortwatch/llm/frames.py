"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwatch.functions.text import column_named
from cohortwatch.session import new_scratch_path
from cohortwatch.sources.tables import write_table

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Takes a batch of input values and returns one sequence per output column.
BatchFunction = Callable[[pa.Array], Sequence[Sequence]]


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table on shared storage, which survives executor loss.

    This also gives Spark size statistics, so it broadcasts the table in a join only if it is small.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, label))


def null_safe_join_key(**fields: Column) -> Column:
    """Build a struct key for a null-safe join against a materialised copy of the same key.

    The fields are declared nullable to match the stored schema. Otherwise the join would cast the
    key, causing an extra shuffle in the next operation on the same key.
    """
    return F.struct(
        *(F.when(value.isNotNull(), value).alias(n) for n, value in fields.items())
    )


def sanitise_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column_named(name).cast("string"), F.lit("")))


def columns_except(rows: DataFrame, excluded: Iterable[str]) -> list[Column]:
    """Return the columns of ``rows`` that are not named in ``excluded``, ignoring case."""
    excluded_names = {name.lower() for name in excluded}
    return [
        column_named(name)
        for name in rows.columns
        if name.lower() not in excluded_names
    ]


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a list of Spark columns such as 'id bigint, text string'."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless already set, to bound Python worker memory on large rows."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def with_batch_columns(
    rows: DataFrame,
    input_col: Column,
    output_schema: str,
    make_batch_fn: Callable[[], BatchFunction],
) -> DataFrame:
    """Add the ``output_schema`` columns, computed from batches of ``input_col`` without a shuffle.

    ``make_batch_fn`` runs once per task and returns the function to apply. Existing columns with
    the same names as the outputs are replaced. All others pass through without leaving the JVM.
    """
    limit_arrow_batches(rows.sparkSession)
    fields = list(ddl_to_arrow_schema(output_schema))

    @F.arrow_udf(StructType.fromDDL(output_schema))
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            columns = zip(batch_fn(batch), fields, strict=True)
            arrays = [pa.array(column, field.type) for column, field in columns]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Wrap the UDF in a generator so a downstream filter on an output can't make Spark run it twice.
    output_cols = F.inline(F.array(compute(input_col)))
    return rows.select(
        *columns_except(rows, (field.name for field in fields)), output_cols
    )
