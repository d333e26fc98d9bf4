"""Near-duplicate document detection with SimHash fingerprints (Charikar, 2002).

Only distinct fingerprints are searched, so exact duplicates add no search cost. Group labelling is
salted to avoid skew from large groups. Text is shuffled only when dropping duplicates.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from casetide.llm.batches import make_batch_udf, sanitize_text
from casetide.llm.hamming import (
    FINGERPRINT_BITS,
    choose_num_segments,
    find_spanning_edges,
)
from casetide.llm.words import HASH_SEED
from casetide.operators.graph import connected_components
from casetide.partitioning import with_group_totals
from casetide.workspace import checkpoint, checkpoint_with_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Spread each fingerprint's documents, and each group's fingerprints, over this many tasks.
NUM_SALT_BUCKETS = 256


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``fingerprint``, the bitwise strict majority of a text's XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. The words of a shingle are joined with
    a single space, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words forms one shingle; a null text or one with no words gets fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in encoded], pa.int64()
        )

    fingerprint_udf = make_batch_udf(docs.sparkSession, fingerprint_batch, pa.int64())
    return docs.withColumn("fingerprint", fingerprint_udf(sanitize_text(text_col)))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    Texts with no words share fingerprint 0, which is matched like any other. Duplicate rows are
    preserved. A group with only null ids has a null ``component_id``. Other columns are ignored.
    """
    grouped_df = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return grouped_df.select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with columns unchanged.

    The row with the minimum id is kept. Null ids sort last, ties on id are broken by text hash, and
    the choice among rows with the same id and text is arbitrary.
    """
    grouped_df = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    canonical_keys_df = (
        grouped_df.filter(F.col("key") == F.col("first")).select("key").distinct()
    )
    keyed_df = docs.select(_row_key(id_col, text_col), F.struct("*").alias("row"))
    return (
        keyed_df.dropDuplicates(["key"]).join(canonical_keys_df, "key").select("row.*")
    )


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a key that distinguishes documents with null or duplicate ids and sorts by id, nulls last."""
    fields = {
        "no_id": F.isnull(id_col),
        "id": F.col(id_col),
        "text_hash": F.xxhash64(text_col),
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()]).alias("key")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its group's minimum key as ``first``."""
    keyed_df = docs.select(_row_key(id_col, text_col), F.col(text_col).alias("text"))
    fingerprints_df = checkpoint(
        with_fingerprints(keyed_df, shingle_words).drop("text")
    )
    distinct_df, n_distinct = checkpoint_with_count(
        fingerprints_df.select("fingerprint").distinct()
    )
    edges_df = find_spanning_edges(
        distinct_df, max_distance, choose_num_segments(n_distinct, max_distance)
    )
    components_df = connected_components(
        edges_df.withColumn("graph", F.lit(0).cast("long"))
    )

    fingerprints_df = fingerprints_df.withColumn(
        "lane", F.pmod(F.xxhash64("key"), F.lit(NUM_SALT_BUCKETS))
    )
    buckets_df = checkpoint(
        fingerprints_df.groupBy("fingerprint", "lane")
        .agg(F.min("key").alias("least"))
        .join(
            components_df.select(F.col("node").alias("fingerprint"), "component"),
            "fingerprint",
            "left",
        )
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    min_keys_df = with_group_totals(
        buckets_df, ["component"], "least", NUM_SALT_BUCKETS, first=(F.min, "least")
    )
    return fingerprints_df.join(min_keys_df, ["fingerprint", "lane"]).select(
        "key", "fingerprint", "first"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )
