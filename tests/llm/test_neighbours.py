import numpy as np
import pytest

from cohortwatch.llm import queries
from cohortwatch.llm.neighbours import (
    CONFIDENCE_MULTIPLIER,
    Shard,
    build_index,
    nearest_neighbours,
)
from cohortwatch.operators.reshaping import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, configured, load

SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.fixture(scope="module")
def vectors():
    """Return random vectors with a non-zero mean and varying norms; the last third are identical."""
    rng = np.random.default_rng(11)
    samples = rng.normal(size=(6_000, 50)) * rng.uniform(0.8, 1.2, (6_000, 1)) + 3
    samples[4_000:] = samples[4_000]
    return samples


@pytest.fixture(scope="module")
def table(spark, vectors):
    return create_literal_df(spark, list(enumerate(vectors.tolist())), SCHEMA)


@pytest.fixture(scope="module")
def index(table):
    return build_index(table)


def recall(result_df, vectors):
    """Return recall@10 and the number of queries answered; also validate scores and ranking."""
    hits = []
    for query_id, neighbours_pdf in (
        result_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        np.testing.assert_allclose(
            neighbours_pdf.score, distances[neighbours_pdf.vec_id], rtol=1e-12
        )
        assert neighbours_pdf["rank"].tolist() == list(range(1, 11))
        assert neighbours_pdf.equals(neighbours_pdf.sort_values(["score", "vec_id"]))
        hits += np.isin(
            np.argsort(distances, kind="stable")[:10], neighbours_pdf.vec_id
        ).tolist()
    return np.mean(hits), len(hits) // 10


@pytest.mark.parametrize("shard_bytes", [100_000, 1 << 30])
def test_recall_against_brute_force(index, table, vectors, shard_bytes):
    result_df = nearest_neighbours(
        index, table.where("vec_id % 20 = 0"), shard_bytes=shard_bytes
    )
    recall_at_10, num_queries = recall(result_df, vectors)
    assert recall_at_10 >= 0.98 and num_queries == 300


def test_multi_file_index_is_searched_in_shards_without_being_shuffled(
    spark, table, vectors
):
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": "450"}):
        multi_file_index = build_index(table)
    result_df = nearest_neighbours(
        multi_file_index, table.where("vec_id % 100 = 0"), shard_bytes=2_800
    )
    recall_at_10, num_queries = recall(result_df, vectors)
    assert recall_at_10 >= 0.98 and num_queries == 60
    assert not set(result_df.inputFiles()) & set(multi_file_index.entries.inputFiles())


def test_distance_estimates_are_unbiased_and_lower_bounds_hold_and_prune(
    index, vectors
):
    shard = Shard(
        index.entries.where("id BETWEEN 100 AND 3999").toArrow(), CONFIDENCE_MULTIPLIER
    )
    centroid, rotation = index.bases.value[50]
    estimates, lower_bounds = shard.estimate((vectors[:100] - centroid) @ rotation)
    squared_distances = np.square(vectors[:100, None] - vectors[shard.ids]).sum(axis=2)
    assert (
        abs((estimates - squared_distances).mean()) < 0.005 * squared_distances.mean()
    )
    assert (lower_bounds <= squared_distances).mean() > 0.99
    assert (lower_bounds <= np.sort(squared_distances)[:, 9:10]).mean() < 0.25
    assert {
        len(row.code) for row in index.entries.select("code").distinct().collect()
    } == {7}


def test_nearest_neighbours_handles_edge_cases(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [-np.inf, 1.0]]
    valid_rows = [
        (10, [1.0, 1.0]),
        (10, [1.0, 1.0]),
        (12, [1.0, 2.0]),
        (11, [2.0, 1.0]),
    ]
    edge_case_rows = [
        (None, [1.0, 1.0]),
        (20, [1.0]),
        (21, [4.0]),
        (30, [1.0, 1.0, 1.0]),
    ]
    df = create_literal_df(
        spark, [*enumerate(invalid_vectors), *valid_rows, *edge_case_rows], SCHEMA
    )
    df = with_conflicting_columns(df)
    queries_df = df.where("vec_id IS NULL OR vec_id < 10 OR vec_id % 10 = 0")
    expected = [(10, 1, 11, 1.0), (10, 2, 12, 1.0), (20, 1, 21, 3.0)]
    assert_same_rows(nearest_neighbours(build_index(df), queries_df), expected)
    assert nearest_neighbours(build_index(df.limit(0)), queries_df).isEmpty()
    assert nearest_neighbours(build_index(df), queries_df.limit(0)).isEmpty()


def test_query_meets_recall_threshold(spark, larger_dir):
    embeddings_pdf = load(larger_dir, "embeddings").sort_values("vec_id")
    assert embeddings_pdf.vec_id.tolist() == list(range(len(embeddings_pdf)))
    result_df = queries.embedding_neighbours(spark, larger_dir)
    recall_at_10, num_queries = recall(
        result_df, np.stack(embeddings_pdf.embedding).astype(float)
    )
    assert (
        recall_at_10 >= 0.95 and num_queries == (embeddings_pdf.vec_id % 100 == 0).sum()
    )
