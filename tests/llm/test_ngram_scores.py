"""Tests comparing stupid-backoff n-gram scores with a pure-Python reference implementation."""

import string
from collections import Counter
from math import exp, log

import pytest
from pyspark.sql import functions as F

from casetide.llm.ngram_scores import score_documents
from tests.llm.texts import documents, prose
from tests.rows import get_physical_plan, collect_sorted


def words_of(text):
    trimmed = [word.strip(string.punctuation) for word in (text or "").lower().split()]
    return tuple(word for word in trimmed if word)


def count_ngrams(words, order):
    ends = range(1, len(words) + 1)
    return Counter(
        words[end - n : end] for end in ends for n in range(min(end, order) + 1)
    )


def reference_scores(texts, order, backoff):
    corpus_counts = sum(
        (count_ngrams(words_of(text), order) for text in texts), Counter()
    )
    for words in map(words_of, texts):
        counts = corpus_counts - count_ngrams(words, order)
        total = 0
        for end in range(1, len(words) + 1):
            ngram = words[max(0, end - order) : end]
            while ngram and not counts[ngram]:
                ngram, total = ngram[1:], total + log(backoff)
            total += log(
                counts[ngram] / counts[ngram[:-1]] if ngram else 1 / (counts[()] + 1)
            )
        yield total


def test_scores_match_hand_computed_values(spark):
    scored_df = score_documents(documents(spark, ["A b, c d", "a b c a b", "b c"]))
    ratios = [2 / 7, 2 / 2, 1 / 2, 0.4**3 / 8]
    total = sum(map(log, ratios))
    assert collect_sorted(scored_df)[0] == pytest.approx(
        (0, 4, 3, 1, total, exp(-total / 4))
    )


@pytest.mark.parametrize("order, block_bytes", [(1, 10**7), (3, 10**7), (5, 20_000)])
def test_scores_match_reference_across_block_sizes(
    spark, many_partitions, order, block_bytes
):
    texts = [prose(seed % 25, 10 * seed) for seed in range(40)]
    texts += [None, "", "...", "É é", prose(1, 30_000), "the " * 20_000, "the the"]
    scored_df = score_documents(
        documents(spark, texts), order, 0.3, block_bytes=block_bytes
    )
    actual = [score for _, score in collect_sorted(scored_df, "doc_id", "log_score")]
    assert actual == pytest.approx(list(reference_scores(texts, order, 0.3)))


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    docs = documents(spark, ["a b", "a b", None], [7, 7, None])
    docs = docs.withColumns(
        dict.fromkeys(["id", "block", "n", "log_score"], F.lit("own"))
    )
    duplicate = (7, 2, 0, 0, pytest.approx(log(1 / 2)), pytest.approx(2**0.5))
    assert collect_sorted(score_documents(docs)) == [
        duplicate,
        duplicate,
        (None, 0, 0, 0, 0, None),
    ]


def test_handles_single_document_and_empty_input(spark):
    assert collect_sorted(
        score_documents(documents(spark, ["a a"])), "n_backoffs", "n_unseen"
    ) == [(3, 2)]
    assert collect_sorted(score_documents(documents(spark, []))) == []


def test_plan_reuses_exchange_and_has_no_broadcast(spark, sample_tables):
    scored_df = score_documents(
        spark.read.parquet(f"{sample_tables}/documents.parquet")
    )
    scored_df.collect()
    plan = get_physical_plan(scored_df)
    assert "ReusedExchange" in plan and "Broadcast" not in plan
