"""Streaming queries that maintain running counts in a stored table.

Each micro-batch appends its unseen rows to a narrow log, and the counts are then updated from
that log. Both steps are idempotent, so a batch replayed after a restart is counted only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortwatch.functions.risk import RISK_LEVELS, risk_level_from_probability
from cohortwatch.operators.uploads import (
    build_cell_checks,
    content_digest,
    with_gpa_errors,
)
from cohortwatch.schemas import PROBABILITY
from cohortwatch.sources.stores import AppendLog, RunningTotals
from cohortwatch.streaming.runtime import start

_ASSESSMENT_LEVEL_SCHEMA = "assessment_id bigint, assessed_on date, level string"
_DAILY_RISK_SCHEMA = """
    assessed_on date, low bigint, moderate bigint, high bigint, critical bigint, unscored bigint
"""
_UPLOAD_QUALITY_SCHEMA = """
    upload_id bigint, row_count bigint, duplicate_rows bigint, missing_values bigint,
    out_of_range bigint, not_numeric bigint
"""
_CHECKED_ROWS_SCHEMA = f"{_UPLOAD_QUALITY_SCHEMA}, digest binary, row_id bigint"


class DailyRiskMonitor:
    """Running counts of assessments by risk level and assessment date."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._seen = AppendLog(
            spark, f"{root}/seen", _ASSESSMENT_LEVEL_SCHEMA, "assessment_id"
        )
        self.counts = RunningTotals(spark, f"{root}/counts", _DAILY_RISK_SCHEMA)

    def follow(
        self, assessments: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start counting a stream of assessments. Redelivered assessments are counted once."""
        assessment_levels = assessments.select(
            "assessment_id",
            F.to_date("assessed_at").alias("assessed_on"),
            risk_level_from_probability(F.col(PROBABILITY)).alias("level"),
        )
        return start(
            assessment_levels, self._count, f"{self._root}/progress", trigger_interval
        )

    def _count(self, batch: DataFrame) -> None:
        level = F.col("level")
        level_flags = {name.lower(): level == name for name in RISK_LEVELS} | {
            "unscored": level.isNull()
        }
        self._seen.append(batch.distinct())
        self.counts.catch_up(
            self._seen, lambda new_rows: new_rows.withColumns(level_flags)
        )


class UploadQualityMonitor:
    """Running counts of rows, duplicates, missing values and invalid GPAs per upload."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._seen = AppendLog(
            spark, f"{root}/seen", _CHECKED_ROWS_SCHEMA, "upload_id", ["row_id"]
        )
        self.counts = RunningTotals(spark, f"{root}/counts", _UPLOAD_QUALITY_SCHEMA)

    def follow(
        self, rows: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start counting upload rows. Only a digest of each row's text is shuffled and stored."""
        return start(rows, self._count, f"{self._root}/progress", trigger_interval)

    def _count(self, batch: DataFrame) -> None:
        """Log each group of identical rows under its minimum row_id, then update the counts."""
        error_counts = (
            sum(map(F.count_if, checks_by_column.values())).alias(name)
            for name, checks_by_column in build_cell_checks().items()
        )
        dedup_key = ["upload_id", "digest"]
        grouped = (
            with_gpa_errors(batch.withColumn("digest", content_digest(batch)))
            .groupBy(*dedup_key)
            .agg(
                F.min("row_id").alias("row_id"),
                F.count("*").alias("row_count"),
                *error_counts,
            )
        )
        logged_rows = self._seen.near(batch)
        seen_keys = (
            logged_rows.select(*dedup_key).distinct().withColumn("known", F.lit(True))
        )
        duplicate_count = F.col("row_count") - F.isnull("known").cast("int")
        self._seen.append_unseen(
            grouped.join(seen_keys, dedup_key, "left")
            .join(logged_rows, "row_id", "left_anti")
            .withColumn("duplicate_rows", duplicate_count)
            .drop("known")
        )
        self.counts.catch_up(self._seen, lambda new_rows: new_rows)
