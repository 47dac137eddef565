"""Streaming queries that update the case tables, using the same rules as the batch stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortwatch.execution import run_concurrently
from cohortwatch.jobs.case_management import CaseStore
from cohortwatch.operators import cases
from cohortwatch.sources.stores import AppendLog, RunningTotals
from cohortwatch.streaming.runtime import start

_SEEN_DECISIONS_SCHEMA = "decision_id bigint, student_id string"
_DECISION_COUNTS_SCHEMA = "student_id string, decisions bigint"


def maintain_watchlist(
    assessments: DataFrame, store: CaseStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert flagged assessments as they arrive.

    The query is stateless: the store keeps each student's highest assessment_id, so late and
    duplicate rows have no effect.
    """
    return start(
        assessments,
        lambda batch: store.watchlist.upsert(cases.build_new_cases(batch)),
        f"{store.root}/progress/watchlist",
        trigger_interval,
    )


def maintain_interventions(
    decisions: DataFrame, store: CaseStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each flagged student's latest decision and a running count of ``decisions``.

    Decisions for students with no flagged case are quarantined as unmatched.
    """
    spark = store.spark
    counts_dir = f"{store.root}/decision_counts"
    seen_log = AppendLog(
        spark, f"{counts_dir}/seen", _SEEN_DECISIONS_SCHEMA, "decision_id"
    )
    counts = RunningTotals(spark, f"{counts_dir}/totals", _DECISION_COUNTS_SCHEMA)

    def upsert_latest_decisions(batch: DataFrame) -> None:
        seen_log.append(batch.select("decision_id", "student_id").distinct())
        counts.catch_up(
            seen_log, lambda new_rows: new_rows.withColumn("decisions", F.lit(1))
        )
        # A late-arriving decision must update the count without overwriting the newer record.
        incoming = cases.get_latest_decisions(batch)
        existing = store.interventions.read().join(incoming, "student_id", "left_semi")
        latest = cases.get_latest_decisions(
            incoming.union(existing.select(incoming.columns))
        )
        store.save_current_decisions(latest.join(counts.read(), "student_id"))

    def process_batch(batch: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: upsert_latest_decisions(batch),
            lambda: store.set_aside_unmatched(batch),
        )

    return start(
        decisions,
        process_batch,
        f"{store.root}/progress/interventions",
        trigger_interval,
    )


def maintain_followup_log(
    followups: DataFrame, store: CaseStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Evaluate each follow-up as it arrives and append it to the log."""
    return start(
        followups,
        store.log_followups,
        f"{store.root}/progress/followups",
        trigger_interval,
    )
