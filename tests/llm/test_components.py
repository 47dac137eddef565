import numpy as np

from cohortwatch.llm import components
from cohortwatch.operators.reshaping import create_literal_df
from tests.llm.support import find_connected_components
from tests.support import assert_same_rows


def test_union_sets_uses_smallest_member_as_root():
    left, right = np.random.default_rng(1).integers(0, 500, (2, 300))
    roots = np.arange(500)
    components.union_sets(roots, left[:100], right[:100])
    components.union_sets(roots, left[100:], right[100:])
    assert dict(enumerate(roots)) == find_connected_components(
        range(500), zip(left, right)
    )


def test_chains_and_stars_larger_than_one_task_converge_in_few_iterations(
    spark, monkeypatch
):
    iterations = []
    original_contract = components._contract

    def contract_with_small_limit(edges, seed, _):
        iterations.append(seed)
        return original_contract(edges, seed, 40)

    monkeypatch.setattr(components, "_contract", contract_with_small_limit)
    chain_edges = [(n + 1, n) for n in range(1_000)]
    star_edges = [(2_500, n) for n in range(2_000, 2_500)]
    edges = [
        *chain_edges,
        *star_edges,
        (-(2**63), 2**63 - 1),
        (5_000, 5_000),
        *star_edges[:5],
    ]
    edges = [edges[index] for index in np.random.default_rng(2).permutation(len(edges))]
    node_ids = {*(node for edge in edges for node in edge), 9_999}

    nodes = create_literal_df(
        spark, [(node_id, node_id) for node_id in node_ids], "node bigint, label bigint"
    )
    result = components.with_min_component_label(
        nodes, create_literal_df(spark, edges, "left bigint, right bigint")
    )
    assert_same_rows(
        result.select("node", "smallest"),
        find_connected_components(node_ids, edges).items(),
    )
    assert 2 < len(iterations) < 20
