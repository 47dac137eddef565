"""Column sets for both tracks, and explicit schemas for the tables read as streams.

The course track covers school pupils graded from 0 to 20. The GPA track covers university
students with yearly grade point averages from 0 to 5.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortwatch.errors import MissingColumnsError


@dataclass(frozen=True)
class Features:
    """A model's numeric and categorical input columns, in feature vector order."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def only(self, names: Iterable[str]) -> "Features":
        """Return the subset of features listed in ``names``."""
        selected = set(names)
        return Features(
            tuple(name for name in self.numeric if name in selected),
            tuple(name for name in self.categorical if name in selected),
        )


# Questionnaire answers and period grades for one pupil in one subject.
COURSE_FEATURES = Features(
    numeric=(
        "age",
        "medu",
        "fedu",
        "traveltime",
        "studytime",
        "failures",
        "famrel",
        "freetime",
        "goout",
        "dalc",
        "walc",
        "health",
        "absences",
        "g1",
        "g2",
    ),
    categorical=(
        "sex",
        "school",
        "address",
        "famsize",
        "pstatus",
        "mjob",
        "fjob",
        "reason",
        "guardian",
        "schoolsup",
        "famsup",
        "paid",
        "activities",
        "nursery",
        "higher",
        "internet",
        "romantic",
        "subject",
    ),
)

# Course records have no pupil ID, so these personal attributes serve as a composite key.
PUPIL_ATTRIBUTES = (
    "school",
    "sex",
    "age",
    "address",
    "famsize",
    "pstatus",
    "medu",
    "fedu",
    "mjob",
    "fjob",
    "reason",
    "nursery",
    "internet",
)

# Yearly GPA columns by study level; level 100 is the first year.
GPA_BY_LEVEL = {100: "gpa_100", 200: "gpa_200", 300: "gpa_300"}
GPA_COLUMNS = tuple(GPA_BY_LEVEL.values())

# Student fields a registry may provide, and the subset required in every class list.
REGISTRY_FIELDS = ("programme", "entry_year", *GPA_COLUMNS)
REQUIRED_UPLOAD_FIELDS = ("programme", *GPA_COLUMNS)
REGISTRY_FEATURES = Features(
    numeric=("entry_year", *GPA_COLUMNS), categorical=("programme",)
)
GPA_FEATURES = REGISTRY_FEATURES.only(REQUIRED_UPLOAD_FIELDS)

UPLOAD_TEXT_COLUMNS = ("student_id", "student_name", *REGISTRY_FIELDS, "remark")

# Map column (header name to value) holding any additional columns in a source file.
EXTRA_COLUMNS = "extra_columns"

# Unique keys for table records and for records ingested from files.
RECORD_KEY = ("record_id",)
FILE_RECORD_KEY = ("file_id", "record_no")

PROBABILITY = "low_performance_probability"
PREDICTED_CGPA = "predicted_final_cgpa"

_SCORED_STUDENT_SCHEMA = """
    student_id string, student_name string, programme string,
    gpa_100 double, gpa_200 double, gpa_300 double,
    predicted_final_cgpa double, low_performance_probability double
"""

ASSESSMENTS_SCHEMA = f"""
    assessment_id bigint, batch_id bigint, assessed_at timestamp_ntz, {_SCORED_STUDENT_SCHEMA},
    final_cgpa double
"""

WATCHLIST_SCHEMA = f"{_SCORED_STUDENT_SCHEMA}, risk_level string, assessment_id bigint"

ADVISER_DECISIONS_SCHEMA = """
    decision_id bigint, decided_at timestamp_ntz, student_id string,
    selected_intervention string, follow_up string, status string, adviser_note string
"""

INTERVENTIONS_SCHEMA = """
    student_id string, student_name string, programme string, warning_level string,
    low_performance_probability double, predicted_final_cgpa double, intervention_priority string,
    selected_intervention string, follow_up string, status string, adviser_note string,
    decision_id bigint, decisions bigint
"""

FOLLOWUPS_SCHEMA = """
    followup_id bigint, recorded_at timestamp_ntz, student_id string, intervention string,
    previous_gpa double, current_gpa double, followup_note string
"""

FOLLOWUP_LOG_SCHEMA = """
    followup_id bigint, student_id string, intervention string, previous_gpa double,
    current_gpa double, gpa_change double, progress_status string, followup_note string,
    risk_level string
"""

UPLOAD_ROWS_SCHEMA = "row_id bigint, upload_id bigint, " + ", ".join(
    f"{name} string" for name in UPLOAD_TEXT_COLUMNS
)


def has_column(rows: DataFrame, name: str) -> bool:
    """Check whether ``rows`` has the column, ignoring case as Spark's name resolution does."""
    return name.lower() in (column.lower() for column in rows.columns)


def require_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``rows`` unchanged, or raise ``MissingColumnsError`` listing every missing column."""
    missing = [name for name in names if not has_column(rows, name)]
    if missing:
        raise MissingColumnsError(missing)
    return rows
