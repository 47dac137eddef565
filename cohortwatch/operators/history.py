"""Transform historical registry sheets into a labelled cohort and compute its CGPA boundaries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.errors import UntrainableDataError
from cohortwatch.functions import headings
from cohortwatch.functions.gpa import low_performance_label
from cohortwatch.functions.risk import CgpaBoundaries
from cohortwatch.functions.text import parse_decimal, format_sequential_id
from cohortwatch.operators.features import find_populated_features
from cohortwatch.operators.joins import skew_lookup_join
from cohortwatch.operators.quantiles import exact_quantiles
from cohortwatch.operators.windows import row_number, with_windows
from cohortwatch.schemas import GPA_COLUMNS, REGISTRY_FIELDS

LOW_PERFORMANCE_QUANTILE = 0.25
COHORT_ID_PREFIX = "NG-STU-"


def map_headers(
    sheet_rows: DataFrame,
    sheet_key: Sequence[str],
    aliases: Mapping[str, Sequence[str]] = headings.HEADER_ALIASES,
) -> DataFrame:
    """Return one row per sheet with each field's 1-based header position in ``FIELD_col``.

    Headers are read from ``cells`` in row 1. The position is null for an unmatched field.
    """
    headers_df = sheet_rows.filter(F.col("row_no") == 1).select(
        *sheet_key, headings.normalise_headers(F.col("cells")).alias("headings")
    )
    match_exprs = [
        headings.best_match_position(
            F.col("headings"), field_aliases, headings.FALLBACK_ALIASES.get(field, ())
        ).alias(field)
        for field, field_aliases in aliases.items()
    ]
    # Expand through a generator so that downstream filters do not re-evaluate the matching.
    matches_df = headers_df.select(
        *sheet_key, F.inline(F.array(F.struct(*match_exprs)))
    )
    positions = headings.resolve_match_conflicts(
        {field: F.col(field) for field in aliases}
    )
    return matches_df.select(
        *sheet_key, *(pos.alias(f"{field}_col") for field, pos in positions.items())
    )


def check_sheet_usability(sheet_rows: DataFrame, sheet_key: Sequence[str]) -> DataFrame:
    """Extend ``map_headers`` with ``usable``: true if a sheet has data and a final CGPA header."""
    last_rows_df = sheet_rows.groupBy(*sheet_key).agg(F.max("row_no").alias("last_row"))
    is_usable = F.col("final_cgpa_col").isNotNull() & (F.col("last_row") > 1)
    mapped_df = map_headers(sheet_rows, sheet_key).join(last_rows_df, list(sheet_key))
    return mapped_df.withColumn("usable", is_usable).drop("last_row")


def conform_sheets(sheet_rows: DataFrame, sheet_key: Sequence[str]) -> DataFrame:
    """Conform the data rows of all sheets with a final CGPA header to a common typed schema.

    The programme defaults to the sheet name if there is no programme header. Numeric fields are
    null if the cell does not contain a finite number.
    """

    def get_cell(field: str) -> Column:
        return F.get("cells", F.col(f"{field}_col") - 1)

    def parse_numeric_cell(field: str) -> Column:
        value = parse_decimal(get_cell(field))
        return F.when(F.abs(value) < float("inf"), value).alias(field)

    header_map_df = map_headers(sheet_rows, sheet_key).filter(
        F.col("final_cgpa_col").isNotNull()
    )
    data_df = sheet_rows.filter(F.col("row_no") > 1)
    programme = F.when(F.col("programme_col").isNull(), F.col("sheet_name"))
    return skew_lookup_join(
        data_df, header_map_df, sheet_key, identity=[*sheet_key, "row_no"], how="inner"
    ).select(
        *sheet_key,
        "row_no",
        programme.otherwise(get_cell("programme")).alias("programme"),
        *map(parse_numeric_cell, ("entry_year", *GPA_COLUMNS, "final_cgpa")),
    )


def require_gpa_feature(features: Sequence[str]) -> None:
    """Raise ``UntrainableDataError`` if ``features`` contains no yearly GPA column."""
    if not set(features) & set(GPA_COLUMNS):
        raise UntrainableDataError("no yearly GPA has a value")


def compute_feature_coverage(df: DataFrame, by: str) -> DataFrame:
    """Return record and label counts, populated features and a usability verdict per group."""
    is_populated = {name: F.count(name) > 0 for name in REGISTRY_FIELDS}
    verdict = (
        F.when(~F.greatest(*(is_populated[name] for name in GPA_COLUMNS)), "NO_GPA")
        .when(F.count("final_cgpa") == 0, "NO_TARGET")
        .otherwise("USABLE")
    )
    return df.groupBy(by).agg(
        F.count("*").alias("records"),
        F.count("final_cgpa").alias("labelled"),
        F.concat_ws(
            ", ", *(F.when(cond, name) for name, cond in is_populated.items())
        ).alias("features"),
        verdict.alias("verdict"),
    )


def compute_cohort_boundaries(df: DataFrame) -> CgpaBoundaries:
    """The lower quartile and the median of the final CGPAs."""
    return CgpaBoundaries(*exact_quantiles(df, "final_cgpa", [0.25, 0.5]))


def compute_low_performance_boundary(
    df: DataFrame, quantile: float = LOW_PERFORMANCE_QUANTILE
) -> float | None:
    """Return the final CGPA at or below which a student is labelled a low performer."""
    return exact_quantiles(df, "final_cgpa", [quantile])[0]


def label_outcomes(df: DataFrame, boundary: float | None) -> DataFrame:
    """Keep records with a final CGPA and add ``low_performance`` (1 at or below ``boundary``)."""
    final_cgpa = F.col("final_cgpa")
    return df.filter(final_cgpa.isNotNull()).withColumn(
        "low_performance", low_performance_label(final_cgpa, boundary)
    )


def build_labelled_cohort(df: DataFrame) -> DataFrame:
    """The records with a final CGPA, labelled by their own lower quartile."""
    return label_outcomes(df, compute_low_performance_boundary(df))


def assign_student_ids(
    df: DataFrame, order_by: Sequence[str], prefix: str = COHORT_ID_PREFIX
) -> DataFrame:
    """Add a sequential ``student_id``, starting at 1. ``order_by`` must be a unique sort key."""
    numbered_df = with_windows(df, [], order_by, student_id=row_number())
    return numbered_df.withColumn(
        "student_id", format_sequential_id(prefix, F.col("student_id"))
    )


@dataclass(frozen=True)
class CohortStats:
    """Training cohort statistics needed for scoring. Field names match the persisted keys."""

    records: int
    low_performance_cgpa_threshold: float | None
    median_cgpa: float | None
    upper_quartile_cgpa: float | None
    low_performance_cases: int
    low_performance_prevalence: float | None
    features: list[str]

    @property
    def boundaries(self) -> CgpaBoundaries:
        return CgpaBoundaries(self.low_performance_cgpa_threshold, self.median_cgpa)


def describe_cohort(
    df: DataFrame, quantile: float = LOW_PERFORMANCE_QUANTILE
) -> CohortStats:
    """Compute quartiles and class balance of labelled records, and list all populated features."""
    threshold, median, upper_quartile = exact_quantiles(
        df, "final_cgpa", [quantile, 0.5, 0.75]
    )
    final_cgpa = F.col("final_cgpa")
    labelled_count, positive_count = df.agg(
        F.count(final_cgpa), F.count_if(final_cgpa <= threshold)
    ).first()
    prevalence = positive_count / labelled_count if labelled_count else None
    features = find_populated_features(df, REGISTRY_FIELDS)
    return CohortStats(
        labelled_count,
        threshold,
        median,
        upper_quartile,
        positive_count,
        prevalence,
        features,
    )
