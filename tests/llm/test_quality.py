"""Tests for the quality classifier, using synthetic clean and deliberately corrupted texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casetide.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    score_quality,
    train_classifier,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_labelled_texts,
    prose,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_texts(range(600))
    return train_classifier(
        documents(spark, texts), make_labels_df(spark, enumerate(labels))
    )


def test_accuracy_on_held_out_texts(spark, model):
    texts, labels = make_labelled_texts(range(1_000, 1_300))
    predicted = collect_by_id(
        score_quality(documents(spark, texts), model), "predicted"
    )
    assert np.mean(np.equal(predicted, labels)) >= 0.98


def test_scores_full_text_without_truncation(spark, model):
    clean = prose(1, 5_000)
    corrupted = f"{clean} {prose(2, 100_000).replace(' ', '### ')}"
    assert collect_by_id(
        score_quality(documents(spark, [clean, corrupted]), model), "predicted"
    ) == [1, 0]


def test_score_is_independent_of_other_rows(spark, model):
    scores = collect_by_id(
        score_quality(documents(spark, EDGE_CASE_TEXTS), model), "score"
    )
    single_row_scores = [
        model.probabilities(pa.array([text or ""]))[0].as_py()
        for text in EDGE_CASE_TEXTS
    ]
    assert scores == single_row_scores
    assert all(0 <= score <= 1 for score in scores) and len(set(scores[:4])) == 1


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    texts, labels = make_labelled_texts(range(90))
    docs = documents(spark, texts)
    labels_df = make_labels_df(spark, enumerate(labels))
    config = TrainingConfig(max_examples=30, bucket_bits=10)
    baseline_model = train_classifier(docs, labels_df, config)
    shuffled_model = train_classifier(
        docs.union(docs).repartition(5), labels_df.union(labels_df), config
    )
    assert baseline_model.n_examples == 30 and np.array_equal(
        baseline_model.vectors, shuffled_model.vectors
    )


def test_training_excludes_invalid_labels_and_oversized_examples(spark):
    docs = documents(spark, ["a", None, "c", "d", "e" * 11, "f"], [1, 2, 3, 4, 5, None])
    rows = [(1, 1), (2, 0), (3, None), (4, 7), (5, 1), (None, 1), (99, 0)]
    colliding_columns = dict.fromkeys(["quality", "label", "id"], F.lit(1))
    config = TrainingConfig(max_example_bytes=10, bucket_bits=10)
    fitted_model = train_classifier(
        docs.withColumns(colliding_columns), make_labels_df(spark, rows), config
    )
    assert fitted_model.n_examples == 2


def test_untrained_model_scores_one_half_and_drops_no_rows(spark):
    docs = documents(spark, ["a", None])
    untrained_model = train_classifier(docs, make_labels_df(spark, []))
    assert collect_by_id(score_quality(docs, untrained_model), "score") == [0.5, 0.5]
    assert drop_low_quality(docs, untrained_model).count() == 2


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark, model):
    clean, corrupted = prose(1, 50), prose(1, 50).replace(" ", "### ")
    docs = documents(spark, [clean, clean, corrupted], [1, 1, 2]).withColumn(
        "score", F.lit("own")
    )
    assert drop_low_quality(docs, model).collect() == docs.collect()[:2]
    assert collect_by_id(score_quality(docs, model), "predicted") == [1, 1, 0]
    assert score_quality(documents(spark, []), model).collect() == []
