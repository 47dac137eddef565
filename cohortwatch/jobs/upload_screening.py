"""Screen current students with saved GPA models, from uploaded class lists or typed records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.execution import cached, run_concurrently
from cohortwatch.functions.risk import is_flagged
from cohortwatch.functions.text import clean_student_id
from cohortwatch.jobs.case_management import CaseStore
from cohortwatch.jobs.gpa_training import GpaModels
from cohortwatch.operators import cases, screening
from cohortwatch.operators import uploads as upload_checks
from cohortwatch.operators.cohort import summarise_screenings
from cohortwatch.schemas import (
    PROBABILITY,
    REGISTRY_FIELDS,
    REQUIRED_UPLOAD_FIELDS,
    require_columns,
)
from cohortwatch.sources.outputs import Run, new_run

# Advice text repeats a few sentences in every row and dominates the output size if uncompressed.
_MAX_UNCOMPRESSED_ROWS = 100_000


def screen_class_lists(
    uploads: DataFrame,
    rows: DataFrame,
    models_dir: str,
    output_dir: str,
    cases_dir: str | None = None,
    required: Sequence[str] = REQUIRED_UPLOAD_FIELDS,
) -> Run:
    """Validate each upload, then score, band, explain and rank the rows of accepted uploads.

    An upload must have all ``required`` columns, whether or not the models use them. Writes
    ``results`` as a table and as CSV with advice text added; a ``summary`` and ``quality`` report
    per upload; and the ``rejected`` uploads, with the rejection reason in ``verdict``.
    If ``cases_dir`` is set, adds each flagged student to that watchlist, keyed by ``case_id``.
    The CSV output is compressed with gzip when there are more than 100,000 results.
    """
    spark = rows.sparkSession
    models = GpaModels.load(spark, models_dir)
    require_columns(uploads, ["upload_id", "header_names"])
    require_columns(
        rows, ["row_id", "upload_id", "student_id", "student_name", *REGISTRY_FIELDS]
    )

    with new_run(spark, output_dir) as run:
        validation_df = upload_checks.validate_uploads(uploads, rows, required)
        quality_df = run.write_table("quality", validation_df)
        is_accepted = F.col("verdict").isin(*upload_checks.ACCEPTED_VERDICTS)
        accepted_df = uploads.join(
            quality_df.filter(is_accepted), "upload_id", "left_semi"
        )

        identified_df = upload_checks.assign_identities(accepted_df, rows).drop(
            "row_no"
        )
        scored_df = models.score(upload_checks.parse_numbers(identified_df))
        with cached(
            screening.screen_live(scored_df).withColumn("case_id", _case_id())
        ) as banded_df:
            ranked_df = screening.with_review_position(
                banded_df, "row_id", by=["upload_id"]
            )
            results_df = run.write_table(
                "results", screening.with_advice_codes(ranked_df, models.boundaries)
            )

        export_df = screening.with_advice_text(results_df, models.boundaries)
        should_compress = results_df.count() > _MAX_UNCOMPRESSED_ROWS
        write_steps = [
            lambda: run.write_csv("results", export_df, compressed=should_compress),
            lambda: run.write_table(
                "summary", summarise_screenings(results_df, "upload_id")
            ),
            lambda: run.write_table("rejected", quality_df.filter(~is_accepted)),
        ]
        if cases_dir is not None:
            store = CaseStore(spark, cases_dir)
            write_steps.append(
                lambda: store.add_screened(_to_cases(results_df), last_by="row_id")
            )
        run_concurrently(spark, *write_steps)
    return run


def _case_id() -> Column:
    """Return the watchlist case ID for flagged rows and null for all others."""
    # Generated IDs restart in every upload, so add the upload ID to avoid overwriting other cases.
    qualified_id = F.concat_ws("@", "student_id", "upload_id")
    student_id = F.when(F.col("id_is_generated"), qualified_id).otherwise(
        F.col("student_id")
    )
    return F.when(is_flagged(F.col("risk_level")), clean_student_id(student_id))


def _to_cases(results_df: DataFrame) -> DataFrame:
    identified_df = cases.with_clean_identity(
        results_df.withColumn("student_id", F.col("case_id"))
    )
    return identified_df.drop("case_id", "id_is_generated", "position")


def screen_students(
    students: DataFrame, models_dir: str, output_dir: str, cases_dir: str | None = None
) -> Run:
    """Score, band and explain typed records, such as one that an adviser entered in a form.

    Writes ``results`` as a table and as CSV. If ``cases_dir`` is set, adds flagged students to
    that watchlist, keeping the highest-risk record for each student.
    """
    spark = students.sparkSession
    models = GpaModels.load(spark, models_dir)
    banded_df = screening.screen_live(models.score(cases.with_clean_identity(students)))
    with new_run(spark, output_dir) as run:
        results_df = run.write_table(
            "results", screening.with_advice_codes(banded_df, models.boundaries)
        )
        run.write_csv(
            "results", screening.with_advice_text(results_df, models.boundaries)
        )
        if cases_dir is not None:
            CaseStore(spark, cases_dir).add_screened(results_df, last_by=PROBABILITY)
    return run
