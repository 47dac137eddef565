"""Test that sliced windows match native Spark windows and distribute a hot key across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortwatch.operators import windows
from tests.support import assert_same_rows, largest_task_share, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: a third of the rows have a null key, and scores have ties and nulls."""
    return spark.range(3000, numPartitions=5).selectExpr(
        "id * 7919 % 3001 - 1500 AS id",
        "CASE WHEN id % 3 > 0 THEN concat('group \"', id % 200) END AS name",
        "CASE WHEN id % 11 > 0 THEN id % 13 / 10 END AS score",
        "id % 5 AS amount",
    )


@pytest.mark.parametrize("by", [[], ["name"], ["name", "amount"]])
def test_all_functions_match_native_windows(rows, by):
    sliced_df = windows.with_windows(
        rows,
        by,
        [*windows.desc_sort_keys(F.col("score")), "id"],
        number=windows.row_number(),
        so_far=windows.running_sum("amount"),
        total=windows.group_sum("amount"),
        least=windows.group_min("score"),
        before=windows.lag("score"),
    )
    partition_window = Window.partitionBy(*by)
    ordered_window = partition_window.orderBy(F.desc_nulls_last("score"), "id")
    expected_df = rows.select(
        "*",
        F.row_number().over(ordered_window),
        F.sum("amount").over(ordered_window),
        F.sum("amount").over(partition_window),
        F.min("score").over(partition_window),
        F.lag("score").over(ordered_window),
    )
    assert_same_rows(sliced_df, collect_tuples(expected_df))


def test_strings_are_ordered_by_code_point(spark):
    texts = ["", "Z", "a", "a ", "é", "\uffff", "\U0001f393", 'say "hi"\n', "\\"]
    df = spark.range(1).select(F.explode(F.lit(texts)).alias("text"))
    numbered_df = windows.with_windows(df, [], ["text"], number=windows.row_number())
    assert_same_rows(
        numbered_df, [(text, i) for i, text in enumerate(sorted(texts), start=1)]
    )


def test_output_types_match_with_and_without_slicing(rows):
    window_functions = {
        "number": windows.row_number(),
        "so_far": windows.running_sum("amount"),
    }
    for source_df in (rows, rows.limit(0)):
        result_df = windows.with_windows(
            source_df, [], ["id"], **window_functions
        ).select(*window_functions)
        assert result_df.dtypes == [("number", "bigint"), ("so_far", "bigint")]


def test_empty_input_returns_no_rows(rows):
    assert windows.with_windows(
        rows.limit(0), [], ["id"], number=windows.row_number()
    ).isEmpty()


def test_hot_key_is_distributed_across_tasks(spark):
    df = spark.range(20_000).withColumn("name", F.lit("hot"))
    numbered_df = windows.with_windows(
        df, ["name"], ["id"], number=windows.row_number()
    )
    assert largest_task_share(numbered_df) < 0.3
