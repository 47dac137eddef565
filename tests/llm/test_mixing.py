import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwatch.llm import mixing, queries
from cohortwatch.operators.reshaping import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    evaluate,
    largest_task_share,
    load,
    get_physical_plan,
    collect_tuples,
)

DOCUMENTS_SCHEMA = "doc_id bigint, source string, size bigint"


def create_schedules_df(spark, weights):
    return create_literal_df(
        spark, list(weights.items()), "source string, weights array<double>"
    )


def plain_size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_reference_targets(sizes, weights):
    targets, budget, uncapped_weights = {}, sum(sizes.values()), dict(weights)
    while True:
        allocations = {
            name: budget * w / sum(uncapped_weights.values())
            for name, w in uncapped_weights.items()
        }
        sources_over_cap = [
            name for name in allocations if allocations[name] > 3 * sizes[name]
        ]
        if not sources_over_cap:
            return targets | allocations
        for name in sources_over_cap:
            targets[name] = 3 * sizes[name]
            budget -= targets[name]
            del uncapped_weights[name]


@pytest.fixture(scope="module")
def corpus(spark):
    source_expr = (
        "element_at(array('falling', 'rising', 'gap'), int(id % 3) + 1) AS source"
    )
    return spark.range(9_000).selectExpr(
        "id AS doc_id", source_expr, "5 + id % 11 AS size"
    )


def test_word_count_splits_on_ascii_whitespace(spark):
    sizes = evaluate(
        spark, mixing.word_count(F.col("text")), "text string", EDGE_CASE_TEXTS
    )
    assert sizes == [plain_size(text) for text in EDGE_CASE_TEXTS]


def test_schedules_are_assigned_round_robin_in_code_point_order_nulls_last(
    spark, as_if_large
):
    sorted_sources = ["", "B", "a", "src10", "src2", "\uffee", "😀", None]
    df = create_literal_df(
        spark, [(name,) for name in sorted_sources[::-1] * 2], "source string"
    )
    schedule_by_source = dict(
        collect_tuples(mixing.assign_schedules_round_robin(df, [[5], [2], [1]]))
    )
    assert [schedule_by_source[name][0] for name in sorted_sources] == [
        5,
        2,
        1,
        5,
        2,
        1,
        5,
        2,
    ]


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"tiny": 10, "small": 150, "large": 1_000, None: 840, "wordless": 0}
    weights = {"tiny": 5, "small": 2, "large": 1, None: 2, "wordless": 5}
    rows = [(n, name, size // 10) for name, size in sizes.items() for n in range(10)]
    positioned_rows = mixing.assign_training_positions(
        create_literal_df(spark, rows, DOCUMENTS_SCHEMA),
        create_schedules_df(
            spark, {name: [weight] for name, weight in weights.items()}
        ),
    ).collect()
    targets = compute_reference_targets(sizes, weights)
    assert targets["tiny"] == 30 and targets["small"] == 450
    assert {row.source: row.target for row in positioned_rows} == pytest.approx(targets)
    for name, size in sizes.items():
        sampled_words = sum(
            row["size"] * len(row.positions)
            for row in positioned_rows
            if row.source == name
        )
        assert abs(sampled_words - targets[name]) <= size / 20


def test_training_order_follows_schedules_throughout(spark, corpus):
    weights = {"falling": [3, 1], "rising": [0, 8], "gap": [2, 0, 0, 2]}
    positioned_df = mixing.assign_training_positions(
        corpus, create_schedules_df(spark, weights)
    )
    mix_pdf = mixing.build_training_order(positioned_df).toPandas()
    assert (
        mix_pdf.position.is_monotonic_increasing
        and mix_pdf.position.between(0, 1).all()
    )

    times = (np.arange(100_000) + 0.5) / 100_000
    rates = {
        name: np.interp(times, np.linspace(0, 1, len(w)), w)
        for name, w in weights.items()
    }
    words_per_rate = corpus.agg(F.sum("size")).first()[0] / sum(
        map(np.sum, rates.values())
    )
    for name, source_pdf in mix_pdf.groupby("source"):
        assert source_pdf.epoch.is_monotonic_increasing
        for time in np.linspace(0, 1, 21):
            expected_words = rates[name][times < time].sum() * words_per_rate
            assert source_pdf["size"][
                source_pdf.position <= time
            ].sum() == pytest.approx(expected_words, abs=8)


def test_mixing_avoids_udfs_and_skew_and_is_independent_of_partitioning(spark, corpus):
    single_source_df = corpus.withColumn("source", F.lit("all"))
    schedules = {"all": [1, 2]}

    def assign_positions(df):
        return mixing.assign_training_positions(
            df, create_schedules_df(spark, schedules), budget_share=1.5
        )

    baseline_df = assign_positions(single_source_df)
    assert_same_rows(
        assign_positions(single_source_df.repartition(5)), collect_tuples(baseline_df)
    )
    assert largest_task_share(baseline_df) < 0.2
    plan = get_physical_plan(mixing.build_training_order(baseline_df))
    assert "rangepartitioning" in plan and not re.search(
        "Python|Arrow|Pandas|SinglePart", plan
    )


def test_tied_positions_are_spread_across_partitions_and_ordered_by_id(spark):
    df = spark.range(2_000).selectExpr(
        "id AS doc_id", "string(id) AS source", "7L AS size"
    )
    mix_df = mixing.build_training_order(
        mixing.assign_training_positions(
            df, mixing.assign_schedules_round_robin(df, [[1]])
        )
    )
    assert largest_task_share(mix_df) < 0.3
    assert collect_tuples(mix_df.select("doc_id", "position")) == [
        (n, 0.5) for n in range(2_000)
    ]


def test_with_sequence_restores_write_order_when_larger_files_are_read_first(
    spark, output_dir, as_if_large
):
    growing_text_expr = "repeat(sha2(string(id), 256), int(id)) AS text"
    df = with_conflicting_columns(
        spark.range(0, 400, 1, 12).selectExpr("id AS doc_id", growing_text_expr)
    )
    df.withColumns({"sequence": F.lit(-1), "_metadata": F.lit(0)}).write.parquet(
        output_dir
    )
    reloaded_df = spark.read.parquet(output_dir)
    assert not reloaded_df.toPandas().doc_id.is_monotonic_increasing
    for mix_df in (reloaded_df, df):
        sequenced_df = mixing.with_sequence(mix_df).select("doc_id", "sequence")
        assert_same_rows(sequenced_df, [(n, n) for n in range(400)])
    assert mixing.with_sequence(df.limit(0)).isEmpty()


def test_mixing_handles_edge_cases(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "a", 10),
        (2, "a", None),
        (3, "a", -4),
        (4, "b", 30),
    ]
    documents_df = with_conflicting_columns(
        create_literal_df(spark, rows, DOCUMENTS_SCHEMA)
    )
    schedules_df = create_schedules_df(spark, {"a": [None, 1, -2], "c": [1], "d": None})
    positioned_df = mixing.assign_training_positions(documents_df, schedules_df)
    expected = [(1, 2), (1, 2), (None, 2), (2, 0), (3, 0), (4, 0)]
    assert_same_rows(positioned_df.select("doc_id", F.size("positions")), expected)
    assert_same_rows(
        mixing.build_training_order(positioned_df).select("bucket"), [("extra",)] * 6
    )
    empty_df = documents_df.limit(0)
    assert mixing.assign_training_positions(
        empty_df, mixing.assign_schedules_round_robin(empty_df, [[1]])
    ).isEmpty()


def test_query_meets_target_for_each_source(spark, larger_dir):
    documents_pdf = load(larger_dir, "documents").set_index("doc_id")
    result_pdf = (
        queries.source_mixture(spark, larger_dir).toPandas().set_index("doc_id")
    )
    assert result_pdf["size"].to_dict() == documents_pdf.text.map(plain_size).to_dict()
    assert (result_pdf.taken <= 3 * result_pdf["size"]).all()

    sizes = result_pdf.groupby("source")["size"].sum().to_dict()
    targets = compute_reference_targets(
        sizes, {name: (5, 2, 1)[n % 3] for n, name in enumerate(sorted(sizes))}
    )
    for name, source_pdf in result_pdf.groupby("source"):
        assert set(source_pdf.source_size) == {sizes[name]}
        assert source_pdf.target.to_numpy() == pytest.approx(targets[name])
        assert (
            abs(source_pdf.taken.sum() - targets[name]) <= source_pdf["size"].max() / 2
        )
