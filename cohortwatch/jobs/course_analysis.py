"""Descriptive analysis jobs for course records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.execution import cached, map_concurrently
from cohortwatch.learning.bundle import ModelBundle
from cohortwatch.operators import course, features
from cohortwatch.schemas import COURSE_FEATURES, PUPIL_ATTRIBUTES, require_columns
from cohortwatch.sources.outputs import Run, get_latest_run, new_run

TOP_FEATURES = 20


def analyse_course(
    records: DataFrame, output_dir: str, models_dir: str | None = None
) -> Run:
    """Summarise final grades, writing the ``report`` table and one CSV per report section.

    If ``models_dir`` is provided, also exports the saved course models' ``top_features``.
    """
    spark = records.sparkSession
    sections_df = course.analysis_sections(
        require_columns(records, course.ANALYSIS_COLUMNS)
    )
    with new_run(spark, output_dir) as run:
        report_df = run.write_table("report", sections_df)

        def export_section(section: str) -> None:
            run.write_csv(
                section, report_df.filter(F.col("section") == section).drop("section")
            )

        map_concurrently(spark, export_section, course.ANALYSIS_SECTIONS)
        if models_dir is not None:
            bundle = ModelBundle.load(spark, get_latest_run(spark, models_dir).folder)
            run.write_csv("top_features", bundle.top_features(spark, TOP_FEATURES))
    return run


def match_pupils(records: DataFrame, output_dir: str) -> Run:
    """Match pupil records across the two subjects.

    Writes the ``pairs`` table and stores its row count in the run metadata.
    """
    require_columns(records, ["record_id", "subject", *PUPIL_ATTRIBUTES])
    with new_run(records.sparkSession, output_dir) as run:
        pairs_df = run.write_table("pairs", course.match_subjects(records))
        run.write_metadata({"pairs": pairs_df.count()})
    return run


def fit_course_preprocessing(records: DataFrame, output_dir: str) -> Run:
    """Fit feature preprocessing parameters on the graded records.

    Writes the ``statistics`` (one row per feature) and ``categories`` (one row per value) tables.
    """
    graded_df = course.graded_records(
        require_columns(records, [*COURSE_FEATURES.names, "g3"])
    )
    with new_run(records.sparkSession, output_dir) as run:
        with cached(features.value_counts(graded_df, COURSE_FEATURES)) as counts_df:
            run.write_tables(
                statistics=features.compute_feature_statistics(counts_df),
                categories=features.index_categories(counts_df),
            )
    return run
