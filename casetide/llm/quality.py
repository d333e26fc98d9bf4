"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

A word's embedding is the mean of the learned vectors for its own hash and its character n-grams.
A document's embedding is the mean over its words and word bigrams, and a softmax maps it to label
probabilities. The model is trained on a bounded sample, and scores all documents without a shuffle.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.llm.batches import (
    make_batch_udf,
    concat_index_ranges,
    iter_slices,
    sanitize_text,
)
from casetide.llm.words import combine_hashes, split_words

QUALITY_THRESHOLD = 0.7


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training sample limits.

    Up to ``max_examples`` labelled documents are sampled by a hash of their id, and any larger than
    ``max_example_bytes`` are then dropped. The model has ``2 ** bucket_bits`` embedding vectors.
    If the sample is too small to reach ``min_steps`` in ``epochs``, training runs extra epochs.
    """

    max_examples: int = 4_000
    max_example_bytes: int = 32 * 2**10
    bucket_bits: int = 18
    dimensions: int = 8
    longest_ngram: int = 4
    epochs: int = 5
    min_steps: int = 5_000
    output_rate: float = 0.05
    vector_rate: float = 30.0
    seed: int = 0


class QualityModel(NamedTuple):
    """An embedding vector per hash bucket, and a softmax layer over the labels 0 and 1."""

    training: TrainingConfig
    n_examples: int
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        features = _HashedFeatures(texts, self.training)
        # The output layer is linear, so it can be applied to each vector before averaging.
        bucket_margins = self.vectors @ (self.output[1] - self.output[0])
        doc_margins = features.document_means(bucket_margins) + (
            self.bias[1] - self.bias[0]
        )
        return pa.array(np.exp(-np.logaddexp(0, -doc_margins)))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Train the classifier on labelled documents using stochastic gradient descent.

    ``labels`` contains the id and a ``label`` of 0 or 1. Rows with a null id or any other label are
    ignored, and duplicate rows are removed. Null texts are treated as empty. The result does not
    depend on row order. With no training examples, every text scores 0.5.
    """
    sampled_labels_df = (
        labels.select(
            F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")
        )
        .filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .distinct()
        .orderBy(F.xxhash64("id", F.lit(config.seed)), "id", "label")
        .limit(config.max_examples)
    )
    sample = (
        docs.select(F.col(doc_id).alias("id"), sanitize_text(text).alias("text"))
        .join(F.broadcast(sampled_labels_df), "id")
        .filter(F.octet_length("text") <= config.max_example_bytes)
        .distinct()
        .orderBy("id", "label", "text")
        .limit(config.max_examples)
        .toArrow()
    )
    texts = sample["text"].combine_chunks()
    bags = [
        bag
        for batch in iter_slices(texts)
        for bag in _HashedFeatures(batch, config).bags()
    ]
    return _fit_sgd(bags, sample["label"].to_numpy(), config)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = QUALITY_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``.

    The score is computed from the full text and no other column. Null texts and texts without words
    map to the zero vector, so only the model's bias determines their score. All rows are kept, and
    existing columns with these two names are overwritten.
    """
    scored_df = docs.withColumn("score", _score_column(docs, model, text))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = QUALITY_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Keep documents scoring at least ``threshold``. A model trained on no examples keeps all."""
    return (
        docs.filter(_score_column(docs, model, text) >= threshold)
        if model.n_examples
        else docs
    )


def _score_column(docs: DataFrame, model: QualityModel, text: str) -> Column:
    return make_batch_udf(docs.sparkSession, model.probabilities, pa.float64())(
        sanitize_text(text)
    )


def _fit_sgd(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    config: TrainingConfig,
) -> QualityModel:
    """Minimize cross-entropy with per-example SGD, decaying the learning rates linearly to zero."""
    rng = np.random.default_rng(config.seed)
    vectors = np.zeros((2**config.bucket_bits, config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (2, config.dimensions))
    bias = np.zeros(2)
    epochs = max(config.epochs, config.min_steps // max(len(bags), 1))
    example_order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for i, decay in zip(
        example_order, np.linspace(1, 0, len(example_order), endpoint=False)
    ):
        buckets, weights = bags[i]
        active_vectors = vectors.take(buckets, axis=0)
        hidden = weights @ active_vectors
        logits = output @ hidden + bias
        error = -np.exp(logits - np.logaddexp(*logits))
        error[labels[i]] += 1
        update = (decay * config.vector_rate * error @ output).astype(np.float32)
        vectors[buckets] = active_vectors + weights[:, None] * update
        output += decay * config.output_rate * np.outer(error, hidden)
        bias += decay * config.output_rate * error
    return QualityModel(config, len(bags), vectors, output, bias)


class _HashedFeatures:
    """Hashed features for a batch of texts: subwords per distinct word, and bigrams per text."""

    def __init__(self, texts: pa.Array, config: TrainingConfig):
        self._words = words = split_words(texts)
        self._n_texts = len(texts)
        word_hashes = words.hashes()
        shift = np.uint64(64 - config.bucket_bits)

        delimited_words = "".join(
            f"<{word}>" for word in words.distinct.to_numpy(zero_copy_only=False)
        )
        characters = np.frombuffer(delimited_words.encode("utf-32-le"), "<u4")
        word_ids = np.arange(len(word_hashes), dtype=np.int32)
        char_word_ids = np.repeat(
            word_ids, pc.utf8_length(words.distinct).to_numpy() + 2
        )
        buckets = [(word_hashes >> shift).astype(np.int32)]
        parent_word_ids = [word_ids]
        ngrams = characters.astype(np.uint64)
        for offset in range(1, config.longest_ngram):
            ngrams = combine_hashes(ngrams[:-1], characters[offset:])
            same_word = char_word_ids[offset:] == char_word_ids[:-offset]
            buckets.append((ngrams[same_word] >> shift).astype(np.int32))
            parent_word_ids.append(char_word_ids[offset:][same_word])
        self._subwords = np.concatenate(buckets)
        self._parents = np.concatenate(parent_word_ids)
        self._n_subwords = np.bincount(self._parents)

        hashes = word_hashes[words.codes]
        bigrams = combine_hashes(hashes[:-1], hashes[1:]) >> shift
        # Repeated-word bigrams share one bucket, so keyword stuffing is learned for any word.
        bigrams[hashes[:-1] == hashes[1:]] = 0
        same_text = words.owners[:-1] == words.owners[1:]
        self._bigrams = bigrams[same_text].astype(np.int32)
        self._bigram_owners = words.owners[1:][same_text]
        self._n_terms = np.maximum(
            2 * np.bincount(words.owners, minlength=len(texts)) - 1, 1
        )

    def document_means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average the per-bucket values over each text's words and bigrams."""
        words = self._words
        word_means = (
            np.bincount(self._parents, bucket_values[self._subwords]) / self._n_subwords
        )
        word_sums = np.bincount(words.owners, word_means[words.codes], self._n_texts)
        bigram_sums = np.bincount(
            self._bigram_owners, bucket_values[self._bigrams], self._n_texts
        )
        return (word_sums + bigram_sums) / self._n_terms

    def bags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct buckets and their weights in the document mean."""
        subwords_by_word = self._subwords[np.argsort(self._parents, kind="stable")]
        subword_starts = np.cumsum(self._n_subwords) - self._n_subwords
        word_bounds, bigram_bounds = (
            pairwise(np.searchsorted(doc_indices, np.arange(self._n_texts + 1)))
            for doc_indices in (self._words.owners, self._bigram_owners)
        )
        bags = []
        for word_range, bigram_range, n_terms in zip(
            word_bounds, bigram_bounds, self._n_terms
        ):
            codes, counts = np.unique(
                self._words.codes[slice(*word_range)], return_counts=True
            )
            sizes = self._n_subwords[codes]
            bigrams = self._bigrams[slice(*bigram_range)]
            terms = np.append(
                subwords_by_word[concat_index_ranges(subword_starts[codes], sizes)],
                bigrams,
            )
            weights = np.append(np.repeat(counts / sizes, sizes), np.ones(len(bigrams)))
            buckets, inverse = np.unique(terms, return_inverse=True)
            bags.append(
                (buckets, (np.bincount(inverse, weights) / n_terms).astype(np.float32))
            )
        return bags
