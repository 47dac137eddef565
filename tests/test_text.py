import random

from pyspark.sql import functions as F

from cohortwatch.functions import text
from tests.support import evaluate


def evaluate_on_strings(spark, column_fn, values):
    return evaluate(spark, column_fn(F.col("value")), "value string", values)


def evaluate_on_doubles(spark, column_fn, values):
    return evaluate(spark, column_fn(F.col("value")), "value double", values)


def test_parse_decimal_accepts_sign_exponent_and_surrounding_spaces(spark):
    values = ["3.5", " 3.50 ", "+3.5", "35e-1", "3.50E+00", "-.5", "4.", "007"]
    assert evaluate_on_strings(spark, text.parse_decimal, values) == [3.5] * 5 + [
        -0.5,
        4.0,
        7.0,
    ]


def test_parse_decimal_returns_null_for_invalid_input(spark):
    values = [
        "",
        " ",
        ".",
        "3,45",
        "1.5d",
        "0x3",
        "NaN",
        "inf",
        "3.2.1",
        "1e",
        "3\n",
        "٣",
        None,
    ]
    assert evaluate_on_strings(spark, text.parse_decimal, values) == [None] * len(
        values
    )


def test_parse_integer(spark):
    values = ["12", " -1 ", "12.0", "ABS", "99999999999"]
    assert evaluate_on_strings(spark, text.parse_integer, values) == [
        12,
        -1,
        None,
        None,
        None,
    ]


def test_identity_cleaning_trims_unicode_whitespace_and_preserves_case_and_zeros(spark):
    raw_ids = ["\t ab/007\xa0", "\u2003a b\u3000", "\xa0", "", None]
    assert (
        evaluate_on_strings(spark, text.clean_student_id, raw_ids)
        == ["ab/007", "a b"] + ["UNASSIGNED"] * 3
    )
    assert evaluate_on_strings(spark, text.clean_student_name, [" "]) == [
        "Not provided"
    ]


def test_sequential_ids_are_zero_padded_and_never_truncated(spark):
    ids = evaluate(
        spark,
        text.format_sequential_id("100%-", F.col("n")),
        "n bigint",
        [7, 10_000, 2**40],
    )
    assert ids == ["100%-0007", "100%-10000", f"100%-{2**40}"]


def test_number_formatting_rounds_from_exact_binary_value(spark):
    rng = random.Random(1)
    values = [step / 2000 for step in range(-200, 10_001)] + [1234.5]
    values += [rng.uniform(-5, 5) for _ in range(500)]
    assert evaluate_on_doubles(spark, text.fixed_point, values) == [
        f"{v:.2f}" for v in values
    ]
    assert evaluate_on_doubles(spark, text.signed_fixed_point, values) == [
        f"{v:+.2f}" for v in values
    ]
    assert evaluate_on_doubles(spark, text.percentage, values) == [
        f"{v:.1%}" for v in values
    ]


def test_number_formatting_preserves_null(spark):
    for formatter in (text.fixed_point, text.signed_fixed_point, text.percentage):
        assert evaluate_on_doubles(spark, formatter, [None]) == [None]
