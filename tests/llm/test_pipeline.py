"""Tests for the corpus pipeline on seeded cases. The documents and the credential are synthetic."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from casetide.llm.tables import ENCODING_TOKENIZER
from casetide.llm.vocabulary import resolve_tokenizer_path
from tests.llm.texts import documents, make_labelled_texts, prose
from tests.rows import collect_sorted

TEXTS, LABELS = make_labelled_texts(range(300))
ITEM = prose(1_001, 30)
LONG = prose(1_002, 40_000)
LEAKY = prose(1_003, 200)
SEEDED_TEXTS = [
    TEXTS[1],
    LONG,
    f"{LONG} one more line",
    f"{prose(1_004, 100)} {ITEM} {prose(1_005, 100)}",
    f"{LEAKY} password: made-up-1",
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(spark, TEXTS + SEEDED_TEXTS),
        "labels": spark.createDataFrame(
            list(enumerate(LABELS)), "doc_id long, quality int"
        ),
        "benchmark": spark.createDataFrame([(0, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, corpus):
    expected_texts = {
        doc_id: text for doc_id, text in enumerate(TEXTS) if LABELS[doc_id]
    }
    expected_texts |= {301: LONG, 304: f"{LEAKY} password: [REDACTED]"}
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(ENCODING_TOKENIZER))
    result = corpus_pipeline.run(spark, corpus)
    assert collect_sorted(result, "doc_id", "text", "n_chars", "token_ids") == [
        (doc_id, text, len(text), tokenizer.encode(text).ids)
        for doc_id, text in expected_texts.items()
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_column_name_collisions_and_empty_input(
    spark, corpus, name, stage
):
    colliding_columns = [
        "score",
        "quality",
        "key",
        "fingerprint",
        "leaks",
        "secrets",
        "n_tokens",
    ]
    docs = documents(spark, [LONG, LONG, TEXTS[1], None, ""], [1, 1, None, 4, 5])
    docs = docs.withColumns(dict.fromkeys(colliding_columns, F.lit("own")))
    result = stage(spark, docs, corpus)
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.dtypes == docs.dtypes
    n_copies = 1 if stage is corpus_pipeline.remove_near_duplicates else 2
    assert [
        doc_id for doc_id, text in collect_sorted(result, "doc_id", "text") if text
    ] == [1] * n_copies + [None]
    assert stage(spark, documents(spark, []), corpus).collect() == []
