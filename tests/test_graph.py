import random

import pytest

from casetide.operators.graph import Adjacency, resolve_chain_ends, connected_components
from tests.rows import collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")


def reference_components(edges):
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_node.values()}


def test_connected_components_match_reference_across_many_small_blocks(spark):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(-300, 300), 600)
    graphs = [
        list(zip(range(600), range(1, 601))),
        list(zip(shuffled_nodes, shuffled_nodes[1:])),
        [(2**62, leaf) for leaf in range(400)],
        [(rng.randrange(500), rng.randrange(500)) for _ in range(300)],
        [(1, 1), (2, 3), (3, 2), (2, 3)],
    ]
    rows = [
        (graph_id, *edge) for graph_id, edges in enumerate(graphs) for edge in edges
    ]
    edges_df = spark.createDataFrame(rows, "graph long, node long, neighbour long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        labelled = collect_sorted(
            connected_components(edges_df, block_edges=50), "graph", "node", "component"
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(labelled) == len({row[:2] for row in labelled})
    components = {}
    for graph_id, node, component in labelled:
        components.setdefault((graph_id, component), set()).add(node)
    assert all(component in nodes for (_, component), nodes in components.items())
    assert {
        (graph_id, frozenset(nodes)) for (graph_id, _), nodes in components.items()
    } == {
        (graph_id, nodes)
        for graph_id, edges in enumerate(graphs)
        for nodes in reference_components(edges)
    }


def test_resolve_chain_ends_handles_long_chains_and_cycles(spark):
    rng = random.Random(6)
    successors = {node: node + 1 for node in range(150)}
    successors |= {200 + step: 200 + (step + 1) % 16 for step in range(16)} | {
        220: 200,
        221: 221,
    }
    successors |= {
        node: rng.choice([None, *range(300, 420)]) for node in range(300, 400)
    }

    def find_chain_end(start):
        node = start
        for _ in successors:
            if successors[node] not in successors:
                return node
            node = successors[node]
        return start

    links_df = spark.createDataFrame(
        list(successors.items()), "node long, successor long"
    )
    assert collect_sorted(resolve_chain_ends(links_df)) == sorted(
        (node, find_chain_end(node)) for node in successors
    )


@pytest.mark.parametrize("min_hub_degree", [3, 1_000])
def test_step_from_hub_returns_each_neighbour_once(spark, min_hub_degree):
    hubs = (0, 10**12)
    edges = [(hub, leaf) for hub in hubs for leaf in range(30)] + [
        (5, 0),
        (5, 6),
        (5, 6),
    ]
    graph = Adjacency(spark.createDataFrame(edges, "a long, b long"), min_hub_degree)
    start_nodes = [0, 5, 99, 10**12]
    symmetric_edges = {
        *edges,
        *[edge[::-1] for edge in edges],
        *zip(start_nodes, start_nodes),
    }
    neighbours_df = graph.step(
        spark.createDataFrame([(n,) for n in start_nodes], "n long"), "n", stay=True
    )
    assert collect_sorted(neighbours_df) == sorted(
        edge for edge in symmetric_edges if edge[0] in start_nodes
    )
