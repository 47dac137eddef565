"""Persistent case tables and the three stages that update them.

Each stage is idempotent, so an interrupted cycle can be recovered by rerunning it from the
start.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch import schemas
from cohortwatch.errors import StoreError
from cohortwatch.execution import run_concurrently
from cohortwatch.operators import cases
from cohortwatch.operators.grouping import latest_per_key
from cohortwatch.sources.outputs import new_run
from cohortwatch.sources.stores import AppendLog, KeyedTable


class CaseStore:
    """Manages the watchlist, interventions and follow-up log under one root path.

    Decisions and follow-ups are joined to the current snapshot of the watchlist, or to
    ``external_cases`` if another system maintains the watchlist.
    """

    def __init__(
        self, spark: SparkSession, root: str, external_cases: DataFrame | None = None
    ):
        self.spark = spark
        self.root = root
        self._external_cases = external_cases
        self.watchlist = KeyedTable(
            spark,
            f"{root}/watchlist",
            schemas.WATCHLIST_SCHEMA,
            ["student_id"],
            "assessment_id",
        )
        self.interventions = KeyedTable(
            spark,
            f"{root}/interventions",
            schemas.INTERVENTIONS_SCHEMA,
            ["student_id"],
            "decision_id",
        )
        self.unmatched_decisions = AppendLog(
            spark,
            f"{root}/unmatched_decisions",
            schemas.ADVISER_DECISIONS_SCHEMA,
            "decision_id",
        )
        self.followups = AppendLog(
            spark, f"{root}/followups", schemas.FOLLOWUP_LOG_SCHEMA, "followup_id"
        )

    def seed_watchlist(self, existing_cases_df: DataFrame) -> None:
        """Initialise the watchlist from existing cases; a no-op if it already exists."""
        if not self.watchlist.exists():
            self.watchlist.replace(existing_cases_df)

    def update_watchlist(self, assessments_df: DataFrame) -> DataFrame:
        """Upsert each student's latest flagged assessment and return the verified watchlist."""
        self.watchlist.upsert(cases.build_new_cases(assessments_df))
        return self._verified_watchlist(
            cases.filter_flagged_assessments(assessments_df)
        )

    def add_screened(self, screened_df: DataFrame, last_by: str) -> DataFrame:
        """Save the flagged students from a new screening and return the verified watchlist.

        Each student's latest row, ordered by ``last_by``, overwrites any existing case. An
        assessment can then replace that row only if it is newer than the overwritten case's.
        """
        flagged_df = cases.filter_flagged_cases(screened_df)
        self.watchlist.overrule(latest_per_key(flagged_df, ["student_id"], [last_by]))
        return self._verified_watchlist(flagged_df)

    def record_interventions(self, decisions_df: DataFrame) -> DataFrame:
        """Upsert each flagged student's latest decision and return the stored interventions.

        Decisions with no flagged case are logged as unmatched. The interventions are also
        exported as CSV.
        """
        run_concurrently(
            self.spark,
            lambda: self.save_current_decisions(
                cases.get_latest_decisions(decisions_df)
            ),
            lambda: self.set_aside_unmatched(decisions_df),
        )
        interventions_df = self.interventions.read()
        with new_run(self.spark, f"{self.root}/exports") as run:
            run.write_csv("interventions", interventions_df.drop("decisions"))
        return interventions_df

    def save_current_decisions(self, latest_decisions_df: DataFrame) -> None:
        """Upsert one decision per student, joined to the student's flagged case."""
        self.interventions.upsert(
            cases.build_intervention_records(latest_decisions_df, self._cases())
        )

    def set_aside_unmatched(self, decisions_df: DataFrame) -> None:
        """Append decisions for students with no flagged case to the unmatched decisions log."""
        self.unmatched_decisions.append(
            cases.find_unmatched_decisions(decisions_df, self._cases())
        )

    def log_followups(self, followups_df: DataFrame) -> None:
        """Evaluate follow-ups against the students' cases and append new ones to the log."""
        self.followups.append(cases.evaluate_followups(followups_df, self._cases()))

    def run_cycle(
        self,
        assessments_df: DataFrame,
        decisions_df: DataFrame,
        followups_df: DataFrame,
    ) -> DataFrame:
        """Run the three stages in order and return each watchlisted student's case status."""
        watchlist_df = self.update_watchlist(assessments_df)
        interventions_df = self.record_interventions(decisions_df)
        self.log_followups(followups_df)
        return cases.get_case_status(
            watchlist_df, interventions_df, self.followups.read()
        )

    def _cases(self) -> DataFrame:
        return (
            self.watchlist.read()
            if self._external_cases is None
            else self._external_cases
        )

    def _verified_watchlist(self, flagged_df: DataFrame) -> DataFrame:
        watchlist_df = self.watchlist.read()
        check = cases.verify_saved(flagged_df, watchlist_df).first()
        if not check.complete:
            raise StoreError(
                f"the watchlist holds {check.verified} of {check.expected} new cases"
            )
        return watchlist_df
