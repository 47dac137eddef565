"""Test the physical plan properties that determine whether a query scales."""

import re

from cohortwatch.operators.windows import row_number, with_windows
from cohortwatch.plans.cohort.queries import (
    screening_batch_summary,
    screening_priority_order,
)
from cohortwatch.plans.course.queries import screen_course
from cohortwatch.plans.evaluation.queries import run_settings_load
from cohortwatch.plans.files.queries import case_files_decode
from cohortwatch.plans.uploads.queries import upload_preview
from tests.support import configured, get_physical_plan


def test_assessment_deduplication_prunes_unused_columns(spark, sample_dir):
    scan_match = re.search(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(screening_batch_summary(spark, sample_dir)),
    )
    columns = re.findall(r"(\w+)#", scan_match[1])
    assert columns == ["assessment_id", "batch_id", "low_performance_probability"]


def test_screening_rules_need_no_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(screen_course(spark, sample_dir))


def test_preview_limit_is_applied_before_shuffle(spark, sample_dir):
    before_shuffle = get_physical_plan(upload_preview(spark, sample_dir)).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in before_shuffle


def test_file_kind_filter_is_pushed_down(spark, sample_dir):
    assert "EqualTo(file_kind,cases)" in get_physical_plan(
        case_files_decode(spark, sample_dir)
    )


def test_run_json_is_parsed_once(spark, sample_dir):
    assert (
        get_physical_plan(run_settings_load(spark, sample_dir)).count("parseJson") == 1
    )


def test_global_ordering_avoids_single_partition(spark, sample_dir, as_if_large):
    assert "SinglePartition" not in get_physical_plan(
        screening_priority_order(spark, sample_dir)
    )


def test_plan_stays_small_with_thousands_of_slices(spark, as_if_large):
    with configured(spark, {"spark.sql.shuffle.partitions": "1000"}):
        numbered_df = with_windows(spark.range(20_000), [], ["id"], number=row_number())
        assert len(get_physical_plan(numbered_df)) < 50_000
        assert numbered_df.filter("number = id + 1").count() == 20_000
