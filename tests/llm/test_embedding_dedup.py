import numpy as np
import pytest

from cohortwatch.llm import embedding_dedup, queries
from cohortwatch.llm.embedding_dedup import Axes, BlockComparator, find_duplicate_groups
from cohortwatch.operators.reshaping import create_literal_df
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, load

SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_vectors(rows, dim, seed=3):
    """Generate vectors with a decaying spectrum: a third in one cluster, the rest in loose ones."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(rows // 8, dim))
    cluster_ids = np.where(
        np.arange(rows) % 3, rng.integers(len(centroids), size=rows), 0
    )
    noise = rng.normal(size=(rows, dim)) * rng.uniform(0, 0.6, (rows, 1))
    return (centroids[cluster_ids] + noise) / np.arange(1, dim + 1) ** 0.5


def compute_adjacency_matrix(vectors, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)


def compute_reference_groups(vectors, threshold=0.9):
    adjacency = compute_adjacency_matrix(vectors, threshold)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    degrees = adjacency.sum(axis=0) + adjacency.sum(axis=1)
    return [(row, degrees[row], root, row == root) for row, root in roots.items()]


@pytest.mark.parametrize("length", [1, 2, 24])
@pytest.mark.parametrize("threshold", [-0.2, 0.5, 0.9, 0.99])
def test_early_stopping_finds_all_similar_pairs(length, threshold):
    vectors = generate_clustered_vectors(240, length)
    comparator = BlockComparator(
        vectors, Axes.from_moments(vectors.T @ vectors), threshold
    )
    actual = np.zeros((240, 240), bool)
    blocks = np.split(np.arange(240), 30)
    for rows in blocks:
        for columns in blocks:
            actual[comparator.links(rows, columns)] = True
    assert (actual == compute_adjacency_matrix(vectors, threshold)).all()


@pytest.mark.parametrize("tile_rows", [70, 10_000])
def test_tiled_comparison_matches_brute_force(spark, as_if_large, tile_rows):
    vectors = generate_clustered_vectors(1_200, 12)
    vectors[100:160], vectors[7] = vectors[99], 3 * vectors[99]
    df = create_literal_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    assert_same_rows(
        find_duplicate_groups(df, tile_bytes=tile_rows * 12 * 8),
        compute_reference_groups(vectors),
    )


def test_distant_tiles_are_not_candidate_pairs(spark):
    rows = [(2, tile, lead) for tile, lead in enumerate([-0.9, -0.5, -0.1, 0.8, 0.9])]
    tiled_df = create_literal_df(spark, rows, "length int, tile bigint, lead double")
    expected = [
        *((2, tile, tile) for tile in range(5)),
        (2, 0, 1),
        (2, 1, 2),
        (2, 3, 4),
    ]
    assert_same_rows(
        embedding_dedup._find_candidate_tile_pairs(tiled_df, 0.9), expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [1e300, 1e299]),
        (12, [1e-300, -0.0]),
    ]
    other_rows = [(None, [2.0, 0.1]), (13, [1.0, 0.0, 0.0]), (14, [-1.0, 0.0])]
    df = create_literal_df(
        spark, [*enumerate(invalid_vectors), *valid_rows, *other_rows], SCHEMA
    )
    expected = [
        *(
            (vec_id, 0, vec_id, True)
            for vec_id in [*range(len(invalid_vectors)), 13, 14]
        ),
        *((vec_id, 4, 10, vec_id == 10) for vec_id in (10, 10, 11, 12, None)),
    ]
    assert_same_rows(find_duplicate_groups(with_conflicting_columns(df)), expected)
    assert find_duplicate_groups(df.limit(0)).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    embeddings = load(sample_dir, "embeddings").sort_values("vec_id")
    ids = embeddings.vec_id.tolist()
    groups = compute_reference_groups(np.stack(embeddings.embedding).astype(float))
    expected = [
        (ids[row], degree, ids[root], is_kept) for row, degree, root, is_kept in groups
    ]
    assert_same_rows(queries.near_duplicate_embeddings(spark, sample_dir), expected)
