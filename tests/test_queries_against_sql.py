"""Test that every query with a SQL equivalent returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortwatch.errors import UntrainableDataError
from cohortwatch.operators import probing
from cohortwatch.plans import get_query_catalogue, get_equivalent_sql
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = {
    name: query
    for name, query in get_query_catalogue().items()
    if get_equivalent_sql(query)
}

# Queries that return rows or run additional steps even when the input is empty.
QUERIES_SUPPORTING_EMPTY_INPUT = (
    "band_policy_comparison",
    "best_f1_threshold",
    "case_cycle",
    "course_analysis_report",
    "course_feature_matrix",
    "gpa_features_apply",
    "institution_overview",
    "label_bottom_quartile",
    "outcome_quantiles",
    "regression_metrics",
    "run_metadata_write",
    "stream_interventions",
    "warning_level_outcomes",
    "watchlist_summary",
)


@pytest.fixture(scope="class")
def results(spark, request):
    """Yield a future for each selected query, run on the test class's ``tables`` fixture.

    Queries on small tables spend most of their time waiting, so several run concurrently.
    """
    data_dir = request.getfixturevalue(request.cls.tables)
    selected_items = (item for item in request.session.items if item.cls is request.cls)
    query_names = [item.callspec.params["name"] for item in selected_items]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(probing, "MIN_ROWS_PER_PROBE", request.cls.min_rows_per_probe)
        yield {
            name: pool.submit(QUERIES[name], spark, data_dir) for name in query_names
        }


class TestSampleTables:
    tables = "larger_dir"
    min_rows_per_probe = probing.MIN_ROWS_PER_PROBE

    @pytest.mark.parametrize("name", QUERIES)
    def test_result(self, results, larger_dir, name):
        assert_matches_sql(results[name].result(), QUERIES[name], larger_dir)


class TestSkewedTables:
    """Force small tables through the slicing and salting used for billions of rows."""

    tables = "skewed_dir"
    min_rows_per_probe = 1

    @pytest.mark.parametrize("name", QUERIES)
    def test_result_and_plan(self, results, skewed_dir, name):
        result_df = results[name].result()
        assert_matches_sql(result_df, QUERIES[name], skewed_dir)

        plan = get_physical_plan(result_df)
        for unscalable_operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "EvalPython",
        ):
            assert unscalable_operator not in plan


class TestEmptyTables:
    tables = "empty_dir"
    min_rows_per_probe = probing.MIN_ROWS_PER_PROBE

    @pytest.mark.parametrize("name", QUERIES_SUPPORTING_EMPTY_INPUT)
    def test_result(self, results, empty_dir, name):
        assert_matches_sql(results[name].result(), QUERIES[name], empty_dir)


def test_history_load_raises_without_usable_sheet(spark, empty_dir):
    with pytest.raises(UntrainableDataError, match="no sheet"):
        QUERIES["gpa_history_load"](spark, empty_dir)
