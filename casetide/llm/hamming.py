"""Match 64-bit fingerprints by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are split into segments, with one hash table per segment. Two fingerprints within a
small Hamming distance are much closer still in at least one segment. Probing the buckets in a small
Hamming ball around each segment's value therefore finds every matching pair. Candidates are then
verified against the full distance.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.operators.graph import EDGES_PER_BLOCK, compute_component_labels
from casetide.partitioning import broadcast_if_small
from casetide.workspace import checkpoint

FINGERPRINT_BITS = 64
# Larger buckets are salted into chunks (the "lane" column) of about this many fingerprints.
CHUNK_SIZE = 256
# Chunk pairs with at most this many candidate pairs are prefiltered in the JVM.
SMALL_PAIR_COUNT = 64
# Approximate cost of a probe, which is shuffled, relative to a candidate, which is only compared.
PROBE_COST = 8


def choose_num_segments(n_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost segment count among those that still probe Hamming balls.

    Larger inputs favour fewer segments.
    """

    def estimate_cost(n_segments: int) -> float:
        return sum(
            len(ball) * (PROBE_COST + n_fingerprints / 2 ** mask.bit_count())
            for mask, ball in _iter_segment_masks(n_segments, max_distance)
        )

    return min(range(max_distance // 3 + 1, max_distance // 2 + 2), key=estimate_cost)


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    n_segments: int,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return ``node``, ``neighbour`` edges connecting fingerprints within ``max_distance`` bits.

    ``fingerprints_df`` has one row per distinct ``fingerprint``. Tasks reduce their edges to a
    spanning forest, which preserves the connected components without emitting every pair of
    near-duplicates. Neither ``n_segments`` nor ``chunk_size`` affects those components.
    """
    masks, balls = zip(*_iter_segment_masks(n_segments, max_distance))
    fingerprint = F.col("fingerprint")
    value = F.col("value")
    salt = F.col("lane")
    segment_values = F.array(
        *[fingerprint.bitwiseAND(_signed_long_literal(mask)) for mask in masks]
    )
    entries_df = fingerprints_df.select(
        fingerprint, F.posexplode(segment_values).alias("segment", "value")
    )

    bucket_keys = ["segment", "value"]
    chunk_counts_df = entries_df.groupBy(*bucket_keys).agg(
        F.ceil(F.count("*") / chunk_size).alias("lanes")
    )
    skewed_buckets_df = broadcast_if_small(
        checkpoint(chunk_counts_df.filter(F.col("lanes") > 1))
    )
    n_chunks = F.coalesce("lanes", F.lit(1))
    index_df = checkpoint(
        entries_df.join(skewed_buckets_df, bucket_keys, "left")
        .groupBy(*bucket_keys, F.pmod(F.xxhash64(fingerprint), n_chunks).alias("lane"))
        .agg(F.collect_list(fingerprint).alias("members"))
    )

    # Distance is symmetric, so a chunk probes only itself and the chunks that sort after it.
    ball = F.array(*[F.array(*map(_signed_long_literal, flips)) for flips in balls])[
        F.col("segment")
    ]
    probes_df = (
        index_df.withColumn("flip", F.explode(ball))
        .select(
            "segment",
            F.struct(value, salt).alias("origin"),
            value.bitwiseXOR(F.col("flip")).alias("value"),
            F.col("members").alias("probing"),
        )
        .filter(F.col("origin.value") <= value)
        .join(skewed_buckets_df, bucket_keys, "left")
        .withColumn("lane", F.explode(F.sequence(F.lit(0), n_chunks - 1)))
        .filter(F.col("origin") <= F.struct(value, salt))
    )

    def has_match(probe: Column) -> Column:
        return F.exists(
            "members",
            lambda member: F.bit_count(probe.bitwiseXOR(member)).between(
                1, max_distance
            ),
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_build_spanning_forest, _iter_verified_edges(batches, max_distance))

    return (
        probes_df.join(index_df, [*bucket_keys, "lane"])
        .filter(
            (F.size("probing") * F.size("members") > SMALL_PAIR_COUNT)
            | F.exists("probing", has_match)
        )
        .select("probing", "members")
        .mapInArrow(verify_candidates, "node long, neighbour long")
    )


def _iter_segment_masks(
    n_segments: int, max_distance: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield each segment's bit mask and the XOR masks that enumerate its Hamming ball.

    The sum of ``radius + 1`` over all segments exceeds ``max_distance``, so every matching pair is
    within the radius of at least one segment.
    """
    bounds = [
        FINGERPRINT_BITS * segment // n_segments for segment in range(n_segments + 1)
    ]
    for segment, (low, high) in enumerate(pairwise(bounds)):
        bits = [1 << position for position in range(low, high)]
        radius = (max_distance - segment) // n_segments
        yield sum(bits), [
            sum(flips) for n in range(radius + 1) for flips in combinations(bits, n)
        ]


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)).cast(
        "long"
    )


def _iter_verified_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the endpoints of verified edges between chunk pairs, in blocks of bounded size."""
    edges, n_edges = [], 0
    for batch in batches:
        for probes, members in zip(*map(_to_numpy_arrays, batch.columns)):
            distances = np.bitwise_count(probes[:, None] ^ members)
            probe_indices, member_indices = np.nonzero(distances <= max_distance)
            edges.append([probes[probe_indices], members[member_indices]])
            n_edges += len(probe_indices) + SMALL_PAIR_COUNT
            if n_edges >= EDGES_PER_BLOCK:
                yield np.hstack(edges)
                edges, n_edges = [], 0
    if edges:
        yield np.hstack(edges)


def _to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    values = lists.values.to_numpy().view(np.uint64)
    return [values[start:end] for start, end in pairwise(lists.offsets.to_pylist())]


def _build_spanning_forest(links: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(links.view(np.int64), return_inverse=True)
    roots = nodes[compute_component_labels(node_indices.reshape(2, -1))]
    is_non_root = roots != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "neighbour": roots[is_non_root]}
    )
