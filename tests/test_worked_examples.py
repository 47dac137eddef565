"""Test query results against hand-calculated expected rows. All student data is synthetic.

The graduates' lower quartile is 2.0 and their median 3.0, so a prediction is CRITICAL up to 2.0,
HIGH up to 2.5 and MODERATE up to 3.0.
"""

import pytest

from cohortwatch import schemas
from cohortwatch.operators.reshaping import create_literal_df, union_all
from cohortwatch.plans import get_query_catalogue
from cohortwatch.schemas import PREDICTED_CGPA, PROBABILITY
from tests.support import assert_same_rows

GPA_SCHEMA = "gpa_100 double, gpa_200 double, gpa_300 double"
NULL_GPAS = (None, None, None)

# Table name -> (full schema, schema of the populated columns, rows).
TABLES = {
    "graduates": (
        "final_cgpa double",
        "final_cgpa double",
        [(1.0,), (2.0,), (3.0,), (4.0,), (5.0,), (None,)],
    ),
    "assessments": (
        schemas.ASSESSMENTS_SCHEMA,
        f"""assessment_id bigint, batch_id bigint, student_id string, programme string, {GPA_SCHEMA},
        {PREDICTED_CGPA} double, {PROBABILITY} double""",
        [
            (3, 2, "A", "Law", 3.0, None, 2.75, 4.0, 0.25),
            (1, 1, " A\xa0", None, 1.5, 2.0, 1.0, 4.0, 0.80),
            (1, 1, " A\xa0", None, 1.5, 2.0, 1.0, 4.0, 0.80),
            (2, 1, "A", "Law", *NULL_GPAS, 2.0, None),
            (4, 1, "B", "Art", None, 1.75, 2.25, 2.5, 0.35),
            (5, 2, "B", "Art", 4.0, None, 3.5, None, 0.35),
            (6, 2, "B", "Zoo", *NULL_GPAS, 3.0, 0.35),
            (7, 3, None, "Zoo", *NULL_GPAS, 1.0, 0.80),
            (8, 3, None, "Nil", *NULL_GPAS, None, None),
            (9, 3, "a", "Law", *NULL_GPAS, 3.0, 0.60),
            (10, 4, "A", "Law", *NULL_GPAS, None, None),
        ],
    ),
    "live_cases": (
        schemas.WATCHLIST_SCHEMA.removesuffix(", assessment_id bigint"),
        f"student_id string, programme string, {GPA_SCHEMA}, risk_level string",
        [
            ("A", "Law", 1.0, 2.0, None, "HIGH"),
            ("B", "Law", *NULL_GPAS, "HIGH"),
            ("C", None, *NULL_GPAS, "MODERATE"),
            ("D", "Law", *NULL_GPAS, "HIGH"),
            ("UNASSIGNED", "Law", *NULL_GPAS, "High"),
        ],
    ),
    "adviser_decisions": (
        schemas.ADVISER_DECISIONS_SCHEMA,
        "decision_id bigint, student_id string, status string",
        [
            *((2, "A", "Completed"), (2, "A", "Completed"), (1, "A", "Planned")),
            *((3, "D", "Completed"), (4, "D", "completed"), (5, "c", "Planned")),
        ],
    ),
    "followups": (
        schemas.FOLLOWUPS_SCHEMA,
        """followup_id bigint, student_id string, intervention string, previous_gpa double,
        current_gpa double""",
        [
            *((2, "A", "tutor", None, 2.5), (1, "A", "tutor", 4.0, 1.0)),
            *((3, "B", "tutor", None, 1.3), (4, "Z", "tutor", 2.0, 2.3)),
            (5, "A", "plan", 3.0, 3.0),
        ],
    ),
    "upload_rows": (
        schemas.UPLOAD_ROWS_SCHEMA,
        "row_id bigint, upload_id bigint, gpa_100 string, remark string",
        [
            *(
                (9, 1, "3.5", None),
                (2, 1, "3.5", None),
                (5, 1, "3.5", None),
                (3, 1, "3.50", None),
            ),
            *((4, 1, "3.5", ""), (6, 1, None, "3.5"), (1, 2, "3.5", None)),
            *((7, 2, None, None), (8, 2, None, None)),
        ],
    ),
}

EXPECTED = {
    "programme_risk_profile": [
        ("Zoo", 1, 0.575, 2.0, 2, 1, 2.0, 1),
        (None, 1, 0.80, 4.0, 1, 1, 1.0, 2),
        ("Art", 2, 0.35, 2.5, 2, 1, 1.0, 3),
        ("Law", 4, 0.425, 3.0, 2, 2, 0.5, 4),
        ("Nil", 0, None, None, 0, 0, None, 5),
    ],
    "priority_queue": [
        (1, 1, " A\xa0", None, 4.0, 0.80, "CRITICAL"),
        (2, 7, None, "Zoo", 1.0, 0.80, "CRITICAL"),
        (3, 2, "A", "Law", 2.0, None, "CRITICAL"),
        (4, 9, "a", "Law", 3.0, 0.60, "HIGH"),
        (5, 4, "B", "Art", 2.5, 0.35, "HIGH"),
    ],
    "gpa_risk_factors": [
        *((1, 1, "GPA_LOW", 100, 1.5), (1, 2, "GPA_LOW", 300, 1.0)),
        (1, 3, "DECLINING", None, None),
        *((4, 1, "GPA_LOW", 200, 1.75), (4, 2, "IMPROVING", None, None)),
        (5, 1, "DECLINING", None, None),
        *(
            (assessment_id, 1, "NONE", None, None)
            for assessment_id in (2, 3, 6, 7, 8, 9, 10)
        ),
    ],
    "risk_level_transitions": [
        ("CRITICAL", "LOW", 1, 1),
        ("MODERATE", "MODERATE", 2, 1),
    ],
    "student_lookup": [
        ("A", 4, 1, None, 0.80, True),
        ("B", 3, 4, "Art", 0.35, True),
        ("UNASSIGNED", 2, 7, "Zoo", 0.80, True),
        ("a", 1, 9, "Law", 0.60, False),
    ],
    "verify_saved_cases": [(1, 2, 2, True), (2, 1, 1, True), (3, 2, 1, False)],
    "recovered_watchlist_cases": [("A", "HIGH", 3, 0.25)],
    "intervention_backlog": [
        ("Law", "HIGH", 3, 1, 1, 1, 1),
        (None, "MODERATE", 1, 1, 0, 0, 0),
    ],
    # In double precision, 2.3 - 2.0 is just under 0.30, so student Z is classified as stable.
    "intervention_outcomes": [
        ("tutor", 3, 1, 1, 1, 0.1, 1 / 3),
        ("plan", 1, 0, 1, 0, 0.0, 0.0),
    ],
    "upload_duplicate_rows": [(5, 1, 2, 1), (9, 1, 2, 2), (8, 2, 7, 1)],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("examples")
    for table_name, (full_schema, partial_schema, rows) in TABLES.items():
        df = union_all(
            [
                create_literal_df(spark, [], full_schema),
                create_literal_df(spark, rows, partial_schema),
            ]
        )
        df.write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, name):
    assert_same_rows(get_query_catalogue()[name](spark, example_dir), EXPECTED[name])
