"""Tests comparing token encoding, decoding and counting with the tokenizers library."""

import json
import unicodedata
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casetide.llm import bpe, vocabulary
from casetide.llm.merging import merge_by_heap, merge_by_rank_array
from casetide.llm.tables import COUNTING_TOKENIZER, ENCODING_TOKENIZER
from casetide.llm.token_counts import count_tokens
from casetide.llm.vocabulary import Vocabulary, WordCache, resolve_tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.rows import get_physical_plan

LONG_TEXTS = [
    prose(1, 30_000),
    "a" * 100_000,
    prose(2, 5_000).replace(" ", ""),
    " " * 9_000 + "x",
]
# Cover every assigned character in the Latin, Greek, Cyrillic, punctuation and symbol blocks.
CODE_POINTS = map(chr, [*range(0x530), *range(0x2000, 0x2200)])
UNICODE_SAMPLE_TEXT = " ".join(
    f"a{char}1" for char in CODE_POINTS if unicodedata.category(char) != "Cn"
)
TEXTS = [*EDGE_CASE_TEXTS, *LONG_TEXTS, UNICODE_SAMPLE_TEXT]


@pytest.fixture(params=[ENCODING_TOKENIZER, COUNTING_TOKENIZER])
def path(request):
    return resolve_tokenizer_path(request.param)


def reference_token_ids(path):
    texts = [text or "" for text in TEXTS]
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def test_token_ids_and_decoded_text_match_tokenizers_library(spark, path):
    result = bpe.round_trip(documents(spark, TEXTS), path)
    expected = reference_token_ids(path)
    assert collect_by_id(result, "token_ids") == expected
    decoded = Tokenizer.from_file(path).decode_batch(
        expected, skip_special_tokens=False
    )
    assert collect_by_id(result, "decoded") == decoded


def test_token_counts_match_tokenizers_library(spark, path):
    counts_df = count_tokens(documents(spark, TEXTS), path)
    assert collect_by_id(counts_df, "n_tokens") == list(
        map(len, reference_token_ids(path))
    )


def test_byte_level_round_trip_is_lossless(spark):
    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    decoded_df = bpe.decode(bpe.encode(documents(spark, TEXTS), path), path)
    assert collect_by_id(decoded_df, "decoded") == [text or "" for text in TEXTS]


def test_decode_skips_invalid_ids_and_replaces_truncated_characters(spark, path):
    tokenizer = Tokenizer.from_file(path)
    truncated_ids = tokenizer.encode("\U00013000").ids[:-1]
    id_lists = [None, [], [70, None, -1, 10**6, 71], truncated_ids]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, token_ids array<long>"
    )
    expected = ["", "", tokenizer.decode([70, 71]), tokenizer.decode(truncated_ids)]
    assert collect_by_id(bpe.decode(df.coalesce(1), path), "decoded") == expected


def test_overwrites_colliding_columns_and_handles_empty_input(spark):
    path = resolve_tokenizer_path(ENCODING_TOKENIZER)
    colliding_columns = dict.fromkeys(
        ["token_ids", "decoded", "n_tokens", "a.b"], F.lit("old")
    )
    docs = documents(spark, ["hi", "hi"], [None, None]).withColumns(colliding_columns)
    result = count_tokens(bpe.round_trip(docs, path), path)
    assert result.columns == docs.columns
    assert [(row.decoded, row.n_tokens) for row in result.collect()] == [
        ("hi</w>", 1)
    ] * 2
    assert (
        count_tokens(bpe.round_trip(documents(spark, []), path), path).collect() == []
    )


def test_round_trip_plan_has_one_python_eval_and_no_shuffle(spark):
    plan = get_physical_plan(
        bpe.round_trip(
            documents(spark, ["a"]), resolve_tokenizer_path(ENCODING_TOKENIZER)
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def reference_bpe_merge(tokens, ranks):
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]:
        _, i = min(candidates)
        tokens = [*tokens[:i], tokens[i] + tokens[i + 1], *tokens[i + 2 :]]
    return tokens


TOKEN_STRATEGY = st.text("ab", min_size=1, max_size=3)


@settings(max_examples=400, deadline=None)
@given(
    st.text("ab", min_size=1),
    st.lists(st.tuples(TOKEN_STRATEGY, TOKEN_STRATEGY), min_size=8, unique=True),
)
def test_heap_and_rank_array_merges_match_reference(word, pairs):
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    expected = reference_bpe_merge(list(word), ranks)
    tokens = list(word)
    assert merge_by_rank_array(list(word), ranks) == expected
    assert len(word) - merge_by_heap(tokens, ranks) == len(expected)
    assert [token for token in tokens if token] == expected


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(vocabulary, "CACHED_WORDS", 3)
    cache = WordCache(len)
    assert [cache["x" * n] for n in range(50)] == list(range(50))
    assert len(cache) <= 3


@pytest.mark.parametrize("part", ["normalizer", "pre_tokenizer", "decoder", "model"])
def test_rejects_unsupported_tokenizer(tmp_path, part):
    with open(resolve_tokenizer_path(COUNTING_TOKENIZER), encoding="utf-8") as file:
        unsupported_config = json.load(file) | {part: {"type": "Other"}}
    (tmp_path / "other.json").write_text(json.dumps(unsupported_config))
    with pytest.raises(ValueError, match="not supported"):
        Vocabulary(tmp_path / "other.json")
