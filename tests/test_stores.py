import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortwatch.errors import MissingArtifactError, SizeLimitError, StoreError
from cohortwatch.execution import collect_bounded
from cohortwatch.operators.reshaping import create_literal_df
from cohortwatch.sources import storage
from cohortwatch.sources.outputs import get_latest_run, new_run
from cohortwatch.sources.storage import VersionedFolder
from cohortwatch.sources.stores import AppendLog, KeyedTable, RunningTotals
from tests.support import assert_same_rows

SCHEMA = "name string, version bigint, note string"


@pytest.fixture
def rows(spark):
    return lambda *records: create_literal_df(spark, records, SCHEMA)


@pytest.fixture
def table(spark, output_dir):
    return KeyedTable(
        spark, output_dir, SCHEMA, ["name"], version="version", max_parts=3
    )


def test_missing_table_reads_as_empty_with_schema(table):
    assert table.read().columns == ["name", "version", "note"]
    assert table.read().isEmpty() and not table.exists()


def test_upsert_keeps_entire_highest_version_row_across_compactions(table, rows):
    table.replace(rows(("a", None, "seeded"), ("b", None, "seeded")))
    for batch in (
        [("a", 5, None)],
        [("a", 3, "late"), ("c", 1, "x")],
        [("c", 1, "again")],
    ):
        table.upsert(rows(*batch))
    assert len(table.superseded()) == 4
    table.upsert(rows(("a", 4, "later still")))
    assert_same_rows(
        table.read(), [("a", 5, None), ("b", None, "seeded"), ("c", 1, "again")]
    )


def test_override_ignores_versions(table, rows):
    table.upsert(rows(("a", 5, "old"), ("b", 1, "kept")))
    table.overrule(rows(("a", None, "new")))
    assert_same_rows(table.read(), [("a", None, "new"), ("b", 1, "kept")])


def test_upsert_replaces_override_only_with_higher_version(
    spark, table, rows, output_dir
):
    table.upsert(rows(("a", 5, "old"), ("b", 1, "kept")))
    for note in ("first", "second"):
        table.overrule(rows(("a", None, note)))
    assert spark.read.parquet(VersionedFolder(spark, output_dir).latest()).count() == 1
    for _ in ("before compaction", "after compaction"):
        table.upsert(rows(("a", 5, "old")))
        assert_same_rows(table.read(), [("a", None, "second"), ("b", 1, "kept")])
    table.upsert(rows(("a", 6, "newer")))
    assert_same_rows(table.read(), [("a", 6, "newer"), ("b", 1, "kept")])


def test_upsert_evolves_schema_with_new_columns(table, rows):
    table.upsert(rows(("a", 1, "x")))
    table.upsert(rows(("b", 2, "y")).drop("note").withColumn("room", F.lit("B12")))
    assert_same_rows(table.read(), [("a", 1, "x", None), ("b", 2, None, "B12")])


def test_empty_batch_creates_no_new_version(spark, table, rows, output_dir):
    table.upsert(rows(("a", 1, "x")))
    versions_before = VersionedFolder(spark, output_dir).versions()
    table.upsert(rows())
    table.overrule(rows())
    assert VersionedFolder(spark, output_dir).versions() == versions_before


def test_failed_write_leaves_previous_version_readable(spark, table, rows):
    table.upsert(rows(("a", 1, "safe")))
    note = F.when(F.col("id") == 7, F.raise_error("made-up failure")).otherwise("new")
    failing_df = spark.range(8).select(
        F.col("id").cast("string").alias("name"), note.alias("note")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(failing_df)
    assert_same_rows(table.read(), [("a", 1, "safe")])
    table.upsert(rows(("a", 2, "rerun")))
    assert_same_rows(table.read(), [("a", 2, "rerun")])


def test_append_log_keeps_existing_records_and_skips_duplicate_ids(
    spark, rows, output_dir
):
    log = AppendLog(spark, output_dir, SCHEMA, "version")
    assert log.read().isEmpty()
    log.append(rows(("a", 1, "first"), ("a", 9, "first")))
    log.append(rows(("a", 1, "changed"), ("a", 2, "first")))
    log.append(rows())
    assert_same_rows(
        log.read(), [("a", 1, "first"), ("a", 2, "first"), ("a", 9, "first")]
    )


def test_late_arriving_record_does_not_trigger_full_log_scan(spark, rows, output_dir):
    log = AppendLog(spark, output_dir, SCHEMA, "version")
    for start in range(-1_000, 3_000, 1_000):
        log.append(rows(("a", start, "x"), ("a", start + 9, "x")).coalesce(1))
    pruned_df = log.near(rows(("late", -1_000, "x"), ("new", 5_000, "x")))
    assert len(pruned_df.inputFiles()) == 1
    assert_same_rows(pruned_df, [("a", -1_000, "x")])


def test_totals_count_each_record_once_across_compactions(spark, rows, output_dir):
    log = AppendLog(spark, f"{output_dir}/log", SCHEMA, "version", max_parts=2)
    totals = RunningTotals(
        spark, f"{output_dir}/sums", "name string, version bigint", max_parts=2
    )
    for version in range(1, 6):
        log.append(rows((None, version, "new"), (None, version - 1, "again")))
        if version != 2:
            totals.catch_up(log, lambda df: df)
            totals.catch_up(log, lambda df: df)
    assert_same_rows(totals.read(), [(None, 15)])


def test_latest_commit_lookup_does_not_list_all_commits(spark, output_dir, monkeypatch):
    writer = VersionedFolder(spark, output_dir)
    for _ in range(100):
        writer.commit(latest_path := writer.draft("run"))
    list_calls = []
    original_list_names = storage.list_names
    monkeypatch.setattr(
        storage,
        "list_names",
        lambda *args: list_calls.append(1) or original_list_names(*args),
    )
    assert (
        VersionedFolder(spark, output_dir).latest() == latest_path
        and len(list_calls) <= 14
    )


def test_only_committed_runs_are_visible(spark, output_dir):
    with pytest.raises(MissingArtifactError):
        get_latest_run(spark, output_dir)
    with new_run(spark, output_dir) as run:
        run.write_metadata({"état": 0.1 + 0.2})
    with pytest.raises(InterruptedError), new_run(spark, output_dir) as interrupted_run:
        interrupted_run.write_metadata({"état": 0})
        raise InterruptedError
    assert get_latest_run(spark, output_dir).metadata() == {"état": 0.1 + 0.2}


def test_rejects_stale_commit_after_concurrent_write(spark, output_dir):
    folder = VersionedFolder(spark, output_dir)
    stale_draft = folder.draft("run")
    concurrent_draft = folder.draft("run")
    folder.commit(concurrent_draft)
    with pytest.raises(StoreError, match="another writer"):
        folder.commit(stale_draft)
    assert folder.latest() == concurrent_draft


def test_collect_bounded_returns_all_rows_or_raises(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(SizeLimitError, match="more than 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")
