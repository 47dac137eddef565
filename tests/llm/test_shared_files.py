import pytest

from cohortwatch.llm.shared_files import read_batches, stage_partitioned
from tests.support import assert_same_rows, configured, collect_tuples


@pytest.fixture(scope="module")
def folder(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS odd")
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": "5"}):
        staged_df, staging_dir = stage_partitioned(df, "with space and 100%", "odd")
    assert_same_rows(staged_df, collect_tuples(df))
    return staging_dir


@pytest.mark.parametrize("shares", [1, 3, 200])
def test_shards_cover_each_row_exactly_once_in_bounded_batches(folder, shares):
    batches = [
        x for n in range(shares) for x in read_batches(f"{folder}/odd=1", 2, n, shares)
    ]
    assert max(map(len, batches)) == 2
    assert sorted(n for batch in batches for n in batch["id"].to_pylist()) == [
        *range(1, 100, 2)
    ]


def test_missing_partition_and_empty_input_yield_no_rows(spark, folder):
    assert not list(read_batches(f"{folder}/odd=2"))
    staged_df, _ = stage_partitioned(
        spark.range(0).selectExpr("id", "id AS part"), "empty", "part"
    )
    assert staged_df.isEmpty() and staged_df.columns == ["id", "part"]
