"""Test the decision rules at their boundary values. All student records are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from cohortwatch.functions import course, gpa, messages, risk
from cohortwatch.functions.risk import CgpaBoundaries
from cohortwatch.operators import screening
from cohortwatch.operators.reshaping import create_literal_df
from cohortwatch.plans.cohort.queries import assess_students, student_advice_notes
from cohortwatch.plans.course.queries import pupil_advice_notes, screen_course
from tests.support import evaluate

BOUNDARIES = CgpaBoundaries(q25=3.0, q50=3.5)
GPA_SCHEMA = "gpa_100 double, gpa_200 double, gpa_300 double"
PUPIL_SCHEMA = """
    g1 int, g2 int, failures int, absences int, studytime int, goout int, health int, famrel int,
    higher string
"""
LOW_RISK_PUPIL = (14, 17, 0, 2, 3, 3, 3, 3, "yes")
BORDERLINE_PUPIL = (10, 11, 0, 10, 2, 4, 4, 4, "Yes")
HIGH_RISK_PUPIL = (9, 9, 1, 11, 1, 5, 2, 2, "no")
ALL_NULL_PUPIL = (None,) * 9


def test_course_and_gpa_risk_thresholds_differ(spark):
    probabilities = [0.29, 0.30, 0.35, 0.60, 0.80, None]

    def get_risk_levels(thresholds):
        return evaluate(
            spark,
            risk.risk_level_from_probability(F.col("p"), thresholds),
            "p double",
            probabilities,
        )

    assert get_risk_levels(risk.COURSE_RISK_THRESHOLDS) == [
        "LOW",
        "MODERATE",
        "MODERATE",
        "HIGH",
        "CRITICAL",
        None,
    ]
    assert get_risk_levels(risk.GPA_RISK_THRESHOLDS) == [
        "LOW",
        "LOW",
        "MODERATE",
        "HIGH",
        "CRITICAL",
        None,
    ]


def test_composite_level_uses_most_severe_signal(spark):
    cases = {
        (3.0, 0.0, 0.0): "CRITICAL",
        (3.25, 0.0, 0.0): "HIGH",
        (3.5, 0.0, 0.0): "MODERATE",
        (3.5, 0.8, 0.0): "CRITICAL",
        (4.0, 0.1, -0.30): "MODERATE",
        (4.0, 0.1, -0.29): "LOW",
        (None, None, None): "LOW",
    }
    level = risk.composite_level(F.col("c"), F.col("p"), F.col("d"), BOUNDARIES)
    assert evaluate(spark, level, "c double, p double, d double", list(cases)) == [
        *cases.values()
    ]


def test_unknown_risk_level_defaults_to_monitor_priority(spark):
    levels = ["LOW", "CRITICAL", "High", None]
    priorities = evaluate(
        spark, risk.gpa_priority(F.col("level")), "level string", levels
    )
    assert priorities == ["ROUTINE", "URGENT", "MONITOR", "MONITOR"]


def test_pupil_risk_factors(spark):
    actual = evaluate(
        spark,
        course.risk_factors(),
        PUPIL_SCHEMA,
        [LOW_RISK_PUPIL, BORDERLINE_PUPIL, ALL_NULL_PUPIL],
    )
    assert actual == [
        ["NONE"],
        ["G2_BELOW_TARGET", "ABSENCE_ELEVATED", "SOCIAL_HIGH"],
        ["NONE"],
    ]


def test_interventions_are_ordered_and_adviser_review_replaces_routine(spark):
    pupils = [HIGH_RISK_PUPIL, LOW_RISK_PUPIL]
    support_codes = [
        "REMEDIAL",
        "ATTENDANCE",
        "STUDY_PLAN",
        "REVISION",
        "TUTORING",
        "TIME_MANAGEMENT",
        "WELFARE",
        "FAMILY_SUPPORT",
    ]
    moderate_codes = evaluate(
        spark, course.interventions(F.lit("MODERATE")), PUPIL_SCHEMA, pupils
    )
    high_codes = evaluate(
        spark, course.interventions(F.lit("HIGH")), PUPIL_SCHEMA, pupils
    )
    assert moderate_codes == [support_codes, ["ROUTINE"]]
    assert high_codes == [["ADVISER_REVIEW", *support_codes], ["ADVISER_REVIEW"]]


def test_strengths_may_be_empty(spark):
    actual = evaluate(
        spark,
        course.strengths(),
        PUPIL_SCHEMA,
        [LOW_RISK_PUPIL, BORDERLINE_PUPIL, HIGH_RISK_PUPIL, ALL_NULL_PUPIL],
    )
    assert [len(codes) for codes in actual] == [6, 1, 0, 0]


def test_clamp_grade_preserves_null(spark):
    clamped = evaluate(
        spark, course.clamp_grade(F.col("g")), "g double", [-1.0, 7.5, 21.0, None]
    )
    assert clamped == [0.0, 7.5, 20.0, None]


def test_trend_is_classified_in_double_precision(spark):
    rows = [(2.0, None, 2.3), (1.8, 2.1, None), (None, 3.0, None), (None, None, None)]
    trends = evaluate(spark, gpa.classify_trend(gpa.gpa_change()), GPA_SCHEMA, rows)
    assert trends == ["STABLE", "IMPROVING", "STABLE", None]


@pytest.mark.parametrize(
    ("columns", "expected"),
    [
        (["gpa_100", "gpa_200", "gpa_300"], [-1.5, None]),
        (["gpa_100", "gpa_200"], [-1.0, -1.0]),
        (["gpa_200", "gpa_300"], [None, None]),
    ],
)
def test_trajectory_years_are_chosen_per_table_not_per_student(
    spark, columns, expected
):
    rows = [(3.5, 2.5, 2.0), (3.5, 2.5, None)]
    assert evaluate(spark, gpa.trajectory_delta(columns), GPA_SCHEMA, rows) == expected


def test_advice_and_evidence_use_different_thresholds(spark):
    small_drop = (4.0, None, 3.72)
    on_boundary = (3.0, None, None)
    no_gpa = (None, None, None)
    rows = [small_drop, on_boundary, no_gpa]
    evidence = evaluate(spark, gpa.evidence_codes(BOUNDARIES), GPA_SCHEMA, rows)
    actions = evaluate(
        spark, gpa.recommended_actions(F.lit("LOW"), BOUNDARIES), GPA_SCHEMA, rows
    )
    assert evidence == [["ABOVE_MEDIAN", "STABLE"], ["AT_OR_BELOW_Q25", "STABLE"], []]
    assert actions == [["ROUTINE", "REVIEW_DECLINE"], ["ROUTINE"], ["ROUTINE"]]


def test_advice_handles_missing_gpa_column(spark):
    schema = "gpa_100 double, gpa_200 double, risk_level string"
    student_df = create_literal_df(spark, [(3.6, 2.7, "HIGH")], schema)
    advice_df = screening.with_advice_text(
        screening.with_advice_codes(student_df, BOUNDARIES), BOUNDARIES
    )
    row = advice_df.first()
    assert (
        row.recommended_action
        == "PRIORITY_CONSULT | REMEDIAL | REVIEW_DECLINE | REVIEW_LOW_GPA"
    )
    assert row.risk_evidence_text == (
        "The level 200 GPA of 2.70 is no higher than the cohort's lower quartile of 3.00."
        " | The GPA fell by 0.90 between levels 100 and 200."
    )


def test_reference_cases_match_expected_level_priority_evidence_and_actions(spark):
    review_actions = "REVIEW_DECLINE | REVIEW_LOW_GPA"
    expected_urgent = (
        "CRITICAL",
        "URGENT",
        f"IMMEDIATE_REVIEW | SUPPORT_PLAN | {review_actions}",
    )
    expected_monitor = (
        "MODERATE",
        "MONITOR",
        f"MONITOR_NEXT | SUPPORT_WEAK_COURSES | {review_actions}",
    )
    cases = {
        (2.5, 2.2, 1.95, 0.9982590352963409): (
            *expected_urgent,
            ["1.95", "3.10", "0.55"],
        ),
        (2.9, 2.55, 2.2, 0.9815132636699874): (
            *expected_urgent,
            ["2.20", "3.10", "0.70"],
        ),
        (3.6, 3.1, 2.7, 0.4246513655190058): (
            *expected_monitor,
            ["2.70", "3.10", "0.90"],
        ),
    }
    boundaries = CgpaBoundaries(q25=3.10087719298246, q50=3.60352422907489)
    scored_df = create_literal_df(
        spark, list(cases), f"{GPA_SCHEMA}, low_performance_probability double"
    )
    advice_df = screening.with_advice_codes(
        screening.screen_live(scored_df), boundaries
    )
    rows = screening.with_advice_text(advice_df, boundaries).collect()
    for row, expected in zip(rows, cases.values(), strict=True):
        numbers = re.findall(r"\d\.\d\d", row.risk_evidence_text)
        assert (
            row.risk_level,
            row.intervention_priority,
            row.recommended_action,
        ) == expected[:3]
        assert (row.risk_evidence, numbers) == (
            "AT_OR_BELOW_Q25 | DECLINING",
            expected[3],
        )


def test_describe_codes_accepts_custom_catalogue(spark):
    descriptions = messages.describe_codes(
        F.col("codes"), {"ROUTINE": "Rien à signaler."}
    )
    actual = evaluate(
        spark, descriptions, "codes array<string>", [["ROUTINE", "OTHER"]]
    )
    assert actual == [["Rien à signaler.", "OTHER"]]


def codes_to_messages(codes: str) -> str:
    return " | ".join(messages.MESSAGE_CATALOGUE[code] for code in codes.split(" | "))


def test_pupil_notes_match_screening_codes(spark, sample_dir):
    joined_df = screen_course(spark, sample_dir).join(
        pupil_advice_notes(spark, sample_dir), "entry_id"
    )
    rows = joined_df.collect()
    assert rows
    for row in rows:
        assert (row.risks, row.support) == (
            codes_to_messages(row.risk_factors),
            codes_to_messages(row.interventions),
        )


def test_student_notes_match_assessment_codes(spark, sample_dir):
    notes_df = student_advice_notes(spark, sample_dir)
    rows = (
        assess_students(spark, sample_dir)
        .join(notes_df, "assessment_id", "full")
        .collect()
    )
    assert rows
    for row in rows:
        assert row.recommended_action_text == codes_to_messages(row.recommended_action)
        assert ("fell by" in row.risk_evidence_text) == (
            "DECLINING" in row.risk_evidence
        )
        assert ("lower quartile" in row.risk_evidence_text) == (
            "Q25" in row.risk_evidence
        )
