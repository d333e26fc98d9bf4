"""Tests comparing SimHash fingerprints and near-duplicate groups with brute-force references."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from casetide.llm.hamming import choose_num_segments, find_spanning_edges
from casetide.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    with_fingerprints,
)
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.rows import collect_sorted


def fingerprint_of(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^ \t-\r]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))


def min_reachable_nodes(adjacency):
    labels = np.arange(len(adjacency))
    while (
        (new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = new_labels
    return labels.tolist()


def reference_components(fingerprints, max_distance=4):
    bits = np.array(fingerprints, np.uint64)
    return min_reachable_nodes(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)


def compute_linked_components(spark, fingerprints, *args):
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    edges_df = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed})), *args
    )
    node_index = {fingerprint: i for i, fingerprint in enumerate(signed.tolist())}
    adjacency = np.zeros((len(signed), len(signed)), bool)
    for node, neighbour in edges_df.collect():
        adjacency[node_index[node], node_index[neighbour]] = True
    return min_reachable_nodes(adjacency | adjacency.T), adjacency.sum()


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c d",
        "A b C d e",
        "a b " * 50,
        prose(1, 20_000),
    ]
    actual = collect_by_id(with_fingerprints(documents(spark, texts)), "fingerprint")
    assert [fingerprint % 2**64 for fingerprint in actual] == list(
        map(fingerprint_of, texts)
    )


@pytest.mark.parametrize(
    "max_distance, n_segments, lane_size",
    [(4, 3, 256), (4, 2, 2), (0, 1, 256), (7, 4, 3)],
)
def test_spanning_edges_match_brute_force_components(
    spark, max_distance, n_segments, lane_size
):
    rng = Random(max_distance)
    fingerprints = [0, 2**63, 2**64 - 1, *[rng.getrandbits(64) for _ in range(20)]]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted(set(fingerprints))
    actual, _ = compute_linked_components(
        spark, fingerprints, max_distance, n_segments, lane_size
    )
    assert actual == reference_components(fingerprints, max_distance)


def test_skewed_bucket_is_connected_without_emitting_all_pairs(spark, many_partitions):
    fingerprints = list(range(2**11))
    components, n_edges = compute_linked_components(spark, fingerprints, 4, 3, 64)
    assert set(components) == {0} and n_edges < 10 * len(fingerprints)


def test_segment_count_decreases_for_large_corpus():
    assert [choose_num_segments(n, 4) for n in (0, 10**7, 10**11)] == [3, 3, 2]


def test_near_duplicate_groups_match_brute_force(spark, many_partitions):
    rng = Random(2)
    texts = [*EDGE_CASE_TEXTS, *[prose(0, 30)] * 100]
    for seed in range(12):
        words = prose(seed, 150).split()
        for _ in range(12):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    expected = reference_components(list(map(fingerprint_of, texts)))
    docs = documents(spark, texts)
    assert collect_by_id(find_near_duplicate_groups(docs), "component_id") == expected
    assert collect_sorted(drop_near_duplicates(docs), "doc_id") == sorted(
        set(zip(expected))
    )


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    rows = [(3, "a"), (3, "a"), (None, "A"), (None, "b"), (None, "B"), (3, "c")]
    ids, texts = zip(*rows, (-1, None), (4, ""))
    colliding_columns = dict.fromkeys(
        ["key", "row", "fingerprint", "component_id", "a.b"], F.lit("own")
    )
    docs = documents(spark, texts, ids).withColumns(colliding_columns)
    assert collect_sorted(
        find_near_duplicate_groups(docs), "doc_id", "component_id"
    ) == [
        (-1, -1),
        *[(3, 3)] * 3,
        (4, -1),
        (None, 3),
        *[(None, None)] * 2,
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted(deduped_df, "doc_id", F.lower("text")) == [
        (-1, None),
        (3, "a"),
        (3, "c"),
        (None, "b"),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
