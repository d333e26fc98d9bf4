"""Tests for benchmark decontamination. All benchmark items and their edits are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casetide.llm import qgrams
from casetide.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.rows import get_physical_plan

BENCHMARK_ITEMS = [prose(seed, 40) for seed in range(100, 104)] + [
    "Wie heißt die größte Straße in Köln?"
]


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def leaks(
    spark, texts, benchmark_rows=tuple(enumerate(BENCHMARK_ITEMS)), rule=LeakRule()
):
    leaks_per_doc = collect_by_id(
        find_leaks(
            documents(spark, texts), make_benchmark_df(spark, benchmark_rows), rule
        ),
        "leaks",
    )
    return [[tuple(leak.values()) for leak in doc_leaks] for doc_leaks in leaks_per_doc]


def least_edits(passage, text):
    """Return the minimum edit distance to any substring of ``text``, using the full DP table."""
    offsets = np.arange(len(text) + 1)
    costs = np.zeros_like(offsets)
    for character in passage:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[:-1] + (text != character), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def damaged(rng, passage, n_edits, letters):
    passage = list(passage)
    for _ in range(n_edits):
        pos = rng.choice([0, len(passage) - 1, *rng.choices(range(len(passage)), k=4)])
        passage[pos : pos + rng.randrange(2)] = rng.choices(letters, k=rng.randrange(2))
    return passage


@pytest.mark.parametrize("q, error_rate", [(8, 0.08), (4, 0.15), (2, 0.3)])
@pytest.mark.parametrize("letters", [[97, 98], [97, 98, 99, 0x161, 0x1F600]])
def test_qgram_filter_matches_brute_force_edit_distance(
    monkeypatch, q, error_rate, letters
):
    monkeypatch.setattr(qgrams, "TILE_CHARS", 128)
    monkeypatch.setattr(qgrams, "TILE_HITS", 500)
    monkeypatch.setattr(qgrams, "ALIGNED_BANDS", 50)
    rng = Random(q)
    passages = [
        np.array(rng.choices(letters, k=size), np.uint32) for size in (24, 37, 64, 64)
    ]
    index = qgrams.PassageIndex(passages, error_rate, q)
    for _ in range(60):
        passage = rng.choice(passages)
        mutated = damaged(
            rng, passage, rng.randrange(int(64 * error_rate * 2)), letters
        )
        prefix, suffix = (
            rng.choices(letters, k=rng.choice([0, 100, 200])) for _ in "ab"
        )
        text = np.array(prefix + mutated + suffix, np.uint32)
        min_distances = {}
        for passage_ids, _, distances in index.matches(text):
            for passage_id, distance in zip(passage_ids, distances):
                min_distances[passage_id] = min(
                    distance, min_distances.get(passage_id, distance)
                )
        assert min_distances == {
            passage_id: distance
            for passage_id, candidate in enumerate(passages)
            if (distance := least_edits(candidate, text))
            <= int(len(candidate) * error_rate)
        }


@pytest.mark.parametrize("rule", [LeakRule(), LeakRule(shard_passages=12)])
def test_finds_verbatim_reformatted_truncated_and_edited_items(spark, rule):
    edited = "".join(
        "z" if i % 20 == 10 else letter for i, letter in enumerate(BENCHMARK_ITEMS[2])
    )
    texts = [
        f"{prose(1, 50)} {BENCHMARK_ITEMS[1]} {prose(2, 50)} {BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[0]}",
        BENCHMARK_ITEMS[1].upper().replace(" ", "!!\n "),
        edited,
        f"{prose(3, 60_000)} {BENCHMARK_ITEMS[3][40:140]}",
        BENCHMARK_ITEMS[4].upper(),
        prose(4, 5_000),
    ]
    assert leaks(spark, texts, rule=rule) == [
        [(0, 0), (1, 0)],
        [(1, 0)],
        [(2, 3)],
        [(3, 0)],
        [(4, 0)],
        [],
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    halves = [BENCHMARK_ITEMS[0][:32], BENCHMARK_ITEMS[0][32:64]] * 20
    assert leaks(spark, halves + EDGE_CASE_TEXTS) == [[]] * (
        len(halves) + len(EDGE_CASE_TEXTS)
    )


def test_handles_null_empty_short_and_duplicate_items(spark):
    benchmark_rows = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (None, BENCHMARK_ITEMS[0]),
        (5, BENCHMARK_ITEMS[1]),
        (5, BENCHMARK_ITEMS[1]),
    ]
    texts = ["yes", "", f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[0]}"]
    assert leaks(spark, texts, benchmark_rows) == [[], [], [(None, 0), (5, 0)]]
    assert leaks(spark, texts, []) == [[], [], []]
    assert leaks(spark, []) == []


def test_repetitive_text_and_item_are_processed_in_tiles(spark):
    assert leaks(spark, ["a" * 100_000], [(1, "a" * 200)]) == [[(1, 0)]]


@pytest.mark.parametrize("rule", [LeakRule(), LeakRule(shard_passages=12)])
def test_drop_contaminated_leaves_clean_rows_unchanged(spark, rule):
    docs = documents(
        spark,
        [BENCHMARK_ITEMS[0], "clean", "clean", None, BENCHMARK_ITEMS[4]],
        [1, 2, 2, None, 4],
    )
    docs = docs.withColumn("leaks", F.lit("own"))
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)), rule
    )
    assert clean_df.collect() == docs.collect()[1:4]
    assert "Exchange" not in get_physical_plan(clean_df)


@pytest.mark.parametrize("broadcast_hits", [0, 1_000])
def test_sharded_index_matches_single_index(spark, many_partitions, broadcast_hits):
    texts = [BENCHMARK_ITEMS[0]] * 40 + [
        f"{BENCHMARK_ITEMS[4]} {BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[0]}",
        BENCHMARK_ITEMS[2],
        "clean",
        *EDGE_CASE_TEXTS,
    ]
    ids = [None, None, 7, 7, *range(len(texts) - 4)]
    docs = documents(spark, texts, ids).repartition(4)
    docs = docs.withColumns(
        dict.fromkeys(["row", "digest", "hits", "lane", "leaks"], F.lit(1))
    )
    benchmark = make_benchmark_df(
        spark, [*enumerate(BENCHMARK_ITEMS), (None, BENCHMARK_ITEMS[0])]
    )
    sharded_rule = LeakRule(shard_passages=12, broadcast_hits=broadcast_hits)
    unsharded_df = find_leaks(docs, benchmark)
    sharded_df = find_leaks(docs, benchmark, sharded_rule)
    assert sharded_df.columns == docs.columns
    assert sorted(map(str, sharded_df.collect())) == sorted(
        map(str, unsharded_df.collect())
    )


def test_sharded_scans_do_not_copy_the_corpus(spark, tmp_path):
    documents(spark, [BENCHMARK_ITEMS[0], "clean"]).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    benchmark = make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS))
    clean_df = drop_contaminated(docs, benchmark, LeakRule(shard_passages=12))
    assert sorted(clean_df.inputFiles()) == sorted(docs.inputFiles())
    assert [row.text for row in clean_df.collect()] == ["clean"]


def test_rejects_error_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError, match="q-gram"):
        LeakRule(error_rate=0.2)
