"""Graph operations on DataFrames: neighbour joins, connected components and chain resolution.

The iterative algorithms need a logarithmic number of iterations. Each is checkpointed to the shared
directory, which keeps query plans short and limits recomputation after executor loss to one
iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.workspace import checkpoint, checkpoint_with_count

# A hub has more than this fraction of all edges, so there are fewer hubs than its reciprocal.
HUB_EDGE_FRACTION = 1 / 500
MIN_HUB_DEGREE = 2_000
# Number of edges a task processes at a time, which bounds its memory use.
EDGES_PER_BLOCK = 1_000_000


class Adjacency:
    """An undirected graph that supports skew-resistant joins from nodes to their neighbours.

    The edges of a hub (a high-degree node) are salted across several buckets, called lanes, and
    rows joined to them are replicated to every bucket. No single task has to process all of a
    hub's edges.
    """

    def __init__(self, pairs: DataFrame, min_hub_degree: int = MIN_HUB_DEGREE):
        """Build from two bigint columns, ignoring direction, duplicates and self-loops."""
        src, dst = map(F.col, pairs.columns)
        both_directions = F.stack(F.lit(2), src, dst, dst, src).alias(
            "_node", "neighbour"
        )
        edges, n_edges = checkpoint_with_count(
            pairs.filter(src != dst).select(both_directions).distinct()
        )
        bucket_size = max(min_hub_degree, int(n_edges * HUB_EDGE_FRACTION))
        hubs = (
            edges.groupBy("_node")
            .count()
            .filter(F.col("count") > bucket_size)
            .collect()
        )
        self._lanes = {node: -(-degree // bucket_size) for node, degree in hubs}
        self._edges = edges

    def step(self, df: DataFrame, node: str, stay: bool = False) -> DataFrame:
        """Repeat each row per ``neighbour`` of its node, including the node itself if ``stay``."""
        edges, join_keys = self._edges, ["_node"]
        source_rows = df.withColumn("_node", F.col(node))
        if self._lanes:
            edges = edges.withColumn("_lane", self.lane("_node", "neighbour"))
            source_rows = source_rows.withColumn("_lane", self._each_lane("_node"))
            join_keys = ["_node", "_lane"]
        joined = source_rows.join(edges, join_keys).drop(*join_keys)
        return (
            joined.unionByName(df.withColumn("neighbour", F.col(node)))
            if stay
            else joined
        )

    def join(
        self, df: DataFrame, node_attributes: DataFrame, node: str, salt: str
    ) -> DataFrame:
        """Join on ``node``, spreading each hub's rows in ``df`` across its buckets by ``salt``."""
        salted = df.withColumn("_lane", self.lane(node, salt))
        replicated = node_attributes.withColumn("_lane", self._each_lane(node))
        return salted.join(replicated.hint("merge"), [node, "_lane"]).drop("_lane")

    def lane(self, node: str, salt: str) -> Column:
        """Return the salt bucket, hashed from ``salt`` for hubs and always 0 for other nodes."""
        return F.pmod(F.hash(salt), self._n_lanes(node))

    def _each_lane(self, node: str) -> Column:
        return F.explode(F.sequence(F.lit(0), self._n_lanes(node) - 1))

    def _n_lanes(self, node: str) -> Column:
        if not self._lanes:
            return F.lit(1)
        n_buckets_by_hub = F.map_from_arrays(
            F.lit(list(self._lanes)).cast("array<bigint>"),
            F.lit(list(self._lanes.values())),
        )
        return F.coalesce(F.try_element_at(n_buckets_by_hub, node), F.lit(1))


def connected_components(
    edges: DataFrame, block_edges: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label the connected components of several graphs at once.

    ``edges`` has the bigint columns ``graph``, ``node`` and ``neighbour``. The result assigns each
    ``graph`` and ``node`` that has an edge a ``component``, which is the ID of one of its members.

    Uses randomised contraction: each iteration merges every node into the node with the lowest
    random priority that any task finds connected to it, then continues on the contracted graph.
    This removes a constant fraction of the nodes for any topology (Bögeholz, Brand and Todor,
    2020), and most of them when range partitioning co-locates neighbours. Once at most
    ``block_edges`` edges remain, they are processed as a single block.
    """
    endpoint_cols = ["node", "neighbour"]
    label_stack = []
    edges = checkpoint(edges.select("graph", *endpoint_cols))
    while True:
        partitioned_edges = edges.repartitionByRange(*edges.columns)
        label_stack.append(
            checkpoint(
                _find_block_representatives(
                    partitioned_edges, len(label_stack), block_edges
                )
            )
        )
        edges, n_remaining = checkpoint_with_count(
            _relabel(
                _relabel(edges, "node", label_stack[-1]), "neighbour", label_stack[-1]
            )
            .filter(F.col("node") != F.col("neighbour"))
            .select(
                "graph",
                F.least(*endpoint_cols).alias("node"),
                F.greatest(*endpoint_cols).alias("neighbour"),
            )
            .distinct()
        )
        if n_remaining <= block_edges:
            break
    if n_remaining:
        label_stack.append(
            _find_block_representatives(
                edges.repartition(1), len(label_stack), block_edges
            )
        )
    labels = label_stack.pop()
    while label_stack:
        labels = _relabel(label_stack.pop(), "component", labels)
    return labels


def compute_component_labels(edges: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``edges.max()`` with the smallest node index in its component.

    ``edges`` has shape (2, n_edges). Uses vectorised union-find: hooks roots onto smaller roots
    and compresses paths until no edges remain between trees.
    """
    parent = np.arange(edges.max(initial=-1) + 1)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent


def _find_block_representatives(
    edges: DataFrame, seed: int, block_edges: int
) -> DataFrame:
    """Set each node's ``component`` to the lowest-priority node connected to it in any block."""

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= block_edges:
                yield pa.concat_batches(block)
                block = []
        if block:
            yield pa.concat_batches(block)

    def index_nodes_by_priority(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (graph, node, priority) in priority order, and edges as index pairs."""
        endpoints = np.hstack(
            [
                [
                    block[name].to_numpy()
                    for name in ("graph", endpoint, f"{endpoint}_priority")
                ]
                for endpoint in ("node", "neighbour")
            ]
        )
        order = np.lexsort(endpoints)
        is_first = np.append(
            True, (endpoints[:, order[1:]] != endpoints[:, order[:-1]]).any(axis=0)
        )
        node_indices = np.empty_like(order)
        node_indices[order] = np.cumsum(is_first) - 1
        return endpoints[:, order[is_first]], node_indices.reshape(2, -1)

    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            (graph, node, priority), indexed_edges = index_nodes_by_priority(block)
            roots = compute_component_labels(indexed_edges)
            columns = [graph, node, node[roots], priority[roots]]
            yield pa.record_batch(columns, ["graph", "node", "component", "priority"])

    priorities = {
        f"{endpoint}_priority": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("node", "neighbour")
    }
    return (
        edges.withColumns(priorities)
        .mapInArrow(
            label_blocks, "graph long, node long, component long, priority long"
        )
        .groupBy("graph", "node")
        .agg(F.min_by("component", "priority").alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label, if it has one."""
    labelled = df.join(
        labels.toDF("graph", column, "_label"), ["graph", column], "left"
    )
    return labelled.withColumn(column, F.coalesce("_label", column)).select(df.columns)


def resolve_chain_ends(edges: DataFrame) -> DataFrame:
    """Follow each ``node``'s ``successor`` to the last node in its chain, returned as ``end``.

    A chain ends where the successor is null or not a known node. Nodes in or leading into a cycle
    resolve to themselves. Uses pointer jumping, which doubles the distance covered per iteration.
    Each iteration resolves at least one node while any acyclic chain is unresolved, so an
    iteration without progress means that only cycles remain.
    """
    valid_successors = edges.select(F.col("node").alias("successor"))
    pointers, n_unresolved = checkpoint_with_count(
        edges.filter(F.col("successor").isNotNull())
        .join(valid_successors, "successor", "left_semi")
        .select("node", F.col("successor").alias("end"), F.lit(False).alias("closed"))
    )
    while n_unresolved:
        next_pointers = pointers.toDF("end", "next_end", "next_closed")
        updated_pointers = (
            pointers.filter(~F.col("closed"))
            .join(next_pointers, "end", "left")
            .select(
                "node",
                F.coalesce("next_end", "end"),
                F.coalesce("next_closed", F.lit(True)),
            )
        )
        prev_n_unresolved = n_unresolved
        pointers, n_unresolved = checkpoint_with_count(
            pointers.filter("closed").union(updated_pointers), ~F.col("closed")
        )
        if n_unresolved == prev_n_unresolved:
            break
    chain_ends = edges.join(pointers.filter("closed"), "node", "left")
    return chain_ends.select("node", F.coalesce("end", "node").alias("end"))
