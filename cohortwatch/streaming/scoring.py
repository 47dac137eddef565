"""Streaming scoring of uploaded student rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortwatch.execution import run_concurrently
from cohortwatch.jobs.gpa_training import GpaModels
from cohortwatch.operators.screening import screen_live
from cohortwatch.operators.uploads import parse_numbers, with_rejection_reason
from cohortwatch.schemas import UPLOAD_ROWS_SCHEMA
from cohortwatch.sources.stores import AppendLog
from cohortwatch.streaming.runtime import start

_SCORED_ROWS_SCHEMA = """
    row_id bigint, upload_id bigint, student_id string, predicted_final_cgpa double,
    low_performance_probability double, risk_level string, intervention_priority string
"""


class UploadScorer:
    """Writes valid rows to the ``scored`` log and invalid rows, with a reason, to ``rejected``."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self.scored = AppendLog(spark, f"{root}/scored", _SCORED_ROWS_SCHEMA, "row_id")
        self.rejected = AppendLog(
            spark, f"{root}/rejected", f"{UPLOAD_ROWS_SCHEMA}, reason string", "row_id"
        )

    def follow(
        self, rows: DataFrame, models_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start scoring a stream of upload rows. Models are loaded once, at query start."""
        models = GpaModels.load(rows.sparkSession, models_dir)

        def process_batch(batch: DataFrame) -> None:
            is_valid = F.col("reason") == ""
            students = parse_numbers(batch.filter(is_valid).drop("reason"))
            run_concurrently(
                batch.sparkSession,
                lambda: self.scored.append(screen_live(models.score(students))),
                lambda: self.rejected.append(batch.filter(~is_valid)),
            )

        return start(
            with_rejection_reason(rows),
            process_batch,
            f"{self._root}/progress",
            trigger_interval,
        )
