"""Score documents with a stupid-backoff model trained on the same corpus (Brants et al., 2007).

The job runs as a distributed aggregation and join, with no broadcast or collect:

1. Documents are compressed and hash-partitioned into blocks of bounded size. Each block is exploded
   into n-grams and pre-aggregated, so even the most frequent n-gram is shuffled once per block.
2. The counts are sharded by n-gram hash. Each shard sums them into its part of the corpus count
   table, and joins that table to the n-grams of each block.
3. The joined counts are shuffled back to their block, where scores are summed per document.

One row per n-gram would shuffle tens of times the corpus size. Instead, the data for each block and
shard is packed into one row of compressed arrays, and returned in the same order without its keys.
"""

import math
import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from casetide.llm.batches import make_batch_udf, sanitize_text
from casetide.llm.words import TokenizedTexts, combine_hashes, split_words

BLOCK_BYTES = 10 * 2**20
_SHARD_KEY_FIELDS = {"block": pa.int64(), "n": pa.int32(), "shard": pa.int64()}
_BLOCK_COUNTS_SCHEMA = pa.schema(
    _SHARD_KEY_FIELDS | {"key_steps": pa.binary(), "counts": pa.binary()}
)
_CORPUS_COUNTS_SCHEMA = pa.schema(_SHARD_KEY_FIELDS | {"counts": pa.binary()})
_SCORES_SCHEMA = "n_words long, n_backoffs long, n_unseen long, log_score double"


def score_documents(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    doc_id: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score the full text of each document using leave-one-out n-gram counts.

    Text is lowercased and split on whitespace, and leading and trailing ASCII punctuation is
    stripped from each word. A word's score is count(n-gram) / count(context) for the longest n-gram
    up to ``order`` found in another document, multiplied by ``backoff`` for each backoff step. A
    word found in no other document backs off once more, to 1 / (words in other documents + 1). A
    document's own counts are excluded because all of its n-grams would otherwise match. N-grams
    are keyed by a 64-bit hash.

    Returns one row per input row with the id, ``n_words``, ``n_backoffs`` (backoff steps),
    ``n_unseen`` (words found in no other document), ``log_score`` (the sum of natural logarithms)
    and ``perplexity``; other columns are ignored. Null texts and texts without words get zeros and
    a null perplexity. Duplicate rows count as separate documents, regardless of id.
    ``block_bytes`` does not affect the result.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be 1 or more, and backoff above 0 and at most 1")
    texts_df = docs.select(F.col(doc_id).alias("id"), sanitize_text(text).alias("text"))
    corpus_bytes = texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(corpus_bytes / block_bytes), parallelism)
    compress_udf = make_batch_udf(docs.sparkSession, _compress_texts, pa.binary())
    blocks_df = texts_df.select(
        "id",
        compress_udf("text").alias("text"),
        F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)).alias("block"),
    )

    def count_ngrams(block: pa.Table) -> pa.Table:
        return _count_block_ngrams(block, order, n_shards=n_blocks)

    def compute_scores(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(block, counts, order, backoff)

    corpus_counts_df = (
        blocks_df.groupBy("block")
        .applyInArrow(count_ngrams, from_arrow_schema(_BLOCK_COUNTS_SCHEMA))
        .groupBy("n", "shard")
        .applyInArrow(_merge_shard_counts, from_arrow_schema(_CORPUS_COUNTS_SCHEMA))
    )
    result_schema = StructType(
        [texts_df.schema["id"], *StructType.fromDDL(_SCORES_SCHEMA)]
    ).toNullable()
    cogrouped = blocks_df.groupBy("block").cogroup(corpus_counts_df.groupBy("block"))
    scores_df = cogrouped.applyInArrow(compute_scores, result_schema)
    perplexity = F.exp(-F.try_divide("log_score", "n_words"))
    return scores_df.withColumn("perplexity", perplexity).withColumnRenamed(
        "id", doc_id
    )


def _compress_texts(texts: pa.Array) -> pa.Array:
    """Compress each text with Zstandard.

    Its entropy coding, which the default shuffle codec lacks, shrinks shuffled text by a third.
    """
    compress = zstandard.ZstdCompressor().compress
    return pa.array(map(compress, texts.cast(pa.binary()).to_pylist()), pa.binary())


def _tokenize_block(block: pa.Table) -> TokenizedTexts:
    decompress = zstandard.ZstdDecompressor().decompress
    texts = pa.array(map(decompress, block["text"].to_pylist()), pa.binary()).cast(
        pa.string()
    )
    return split_words(pc.utf8_lower(texts), trim=string.punctuation)


def _iter_ngram_keys(
    words: TokenizedTexts, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield n, a mask of the words that end an n-gram, and the n-gram keys, for n in 0..order."""
    keys = hashes = words.hashes()[words.codes]
    same_doc_as_prev = np.diff(words.owners, prepend=-1) == 0
    end_mask = np.ones(len(keys), bool)
    yield 0, end_mask, np.zeros_like(keys)
    yield 1, end_mask, keys
    for n in range(2, order + 1):
        keys = combine_hashes(np.roll(keys, 1), hashes)
        end_mask = np.roll(end_mask, 1) & same_doc_as_prev
        yield n, end_mask, keys[end_mask]


def _count_block_ngrams(block: pa.Table, order: int, n_shards: int) -> pa.Table:
    """Return a block's sorted distinct n-gram keys and counts, with one row per n and shard."""
    block_id, rows = block["block"][0].as_py(), []
    for n, _, ngram_keys in _iter_ngram_keys(_tokenize_block(block), order):
        keys, counts = np.unique(ngram_keys, return_counts=True)
        shards = ((keys >> 32) * n_shards >> 32).view(np.int64)
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(shards, prepend=-1)), len(keys)]
        ):
            key_deltas = np.diff(keys[start:end], prepend=np.uint64(0))
            row = (
                block_id,
                n,
                shards[start],
                _compress_ints(key_deltas),
                _compress_ints(counts[start:end]),
            )
            rows.append(dict(zip(_BLOCK_COUNTS_SCHEMA.names, row)))
    return pa.Table.from_pylist(rows, _BLOCK_COUNTS_SCHEMA)


def _merge_shard_counts(shard: pa.Table) -> pa.Table:
    """Sum a shard's counts across blocks and return the totals for each block's n-grams."""
    keys = [
        np.cumsum(_decompress_ints(deltas)) for deltas in shard["key_steps"].to_pylist()
    ]
    counts = np.concatenate(
        [_decompress_ints(blob) for blob in shard["counts"].to_pylist()]
    )
    key_indices = np.unique(np.concatenate(keys), return_inverse=True)[1]
    totals = np.bincount(key_indices, counts)
    block_totals = np.split(
        totals[key_indices], np.cumsum([len(block_keys) for block_keys in keys[:-1]])
    )
    return shard.select(list(_SHARD_KEY_FIELDS)).append_column(
        "counts", pa.array(map(_compress_ints, block_totals))
    )


def _score_block(
    block: pa.Table, counts: pa.Table, order: int, backoff: float
) -> pa.Table:
    words = _tokenize_block(block)
    counts = counts.sort_by("shard")

    def get_corpus_counts(n: int) -> np.ndarray:
        blobs = counts.filter(pc.equal(counts["n"], n))["counts"].to_pylist()
        return np.concatenate([np.empty(0), *map(_decompress_ints, blobs)])

    def sum_by_document(values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(words.owners, values, minlength=len(block))

    # The empty n-gram ends at every word, so its count is the number of words.
    ngrams = _iter_ngram_keys(words, order)
    context_counts = _leave_one_out_counts(
        *next(ngrams)[1:], words.owners, get_corpus_counts(0)
    )
    ratios = 1 / (context_counts + 1)
    backoffs = np.zeros(len(ratios), np.int16)
    unseen = np.ones(len(ratios), bool)
    for n, end_mask, keys in ngrams:
        ngram_counts = _leave_one_out_counts(
            end_mask, keys, words.owners, get_corpus_counts(n)
        )
        found = ngram_counts > 0
        np.divide(
            ngram_counts,
            np.maximum(context_counts, ngram_counts),
            out=ratios,
            where=found,
        )
        backoffs += end_mask & ~found
        unseen &= ~found
        context_counts = np.roll(ngram_counts, 1)
    return pa.table(
        {
            "id": block["id"],
            "n_words": sum_by_document(),
            "n_backoffs": sum_by_document(backoffs).astype(np.int64),
            "n_unseen": sum_by_document(unseen).astype(np.int64),
            "log_score": sum_by_document(
                np.log(ratios) + backoffs * math.log(backoff)
            ).astype(float),
        }
    )


def _leave_one_out_counts(
    end_mask: np.ndarray,
    keys: np.ndarray,
    doc_indices: np.ndarray,
    corpus_counts: np.ndarray,
) -> np.ndarray:
    """Return the count in other documents of the n-gram ending at each word, or 0 if none."""
    ranks = np.unique(keys, return_inverse=True)[1]
    # Sorting by (rank, position) groups the occurrences of an n-gram within each document.
    sorted_pairs = np.sort(ranks << 32 | np.flatnonzero(end_mask))
    ranks = sorted_pairs >> 32
    positions = sorted_pairs & 0xFFFFFFFF
    group_starts = np.flatnonzero(
        np.diff(ranks << 32 | doc_indices[positions], prepend=-1)
    )
    own_counts = np.diff(group_starts, append=len(positions))
    other_counts = np.zeros(len(end_mask))
    other_counts[positions] = np.repeat(
        corpus_counts[ranks[group_starts]] - own_counts, own_counts
    )
    return other_counts


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, so that high-order zero bytes take almost no space."""
    return zstandard.compress(
        numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_ints(column: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(column), np.uint8).reshape(8, -1)
    return byte_planes.T.copy().view("<u8").ravel()
