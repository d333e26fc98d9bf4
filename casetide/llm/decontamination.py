"""Detect benchmark items in documents, including reformatted, truncated or lightly edited copies.

The benchmark is indexed in shards with a bounded number of passages. Each shard is broadcast, and
the documents are scanned once per shard. Only the hits are checkpointed between passes, and the
documents are shuffled only if there are too many hits to broadcast.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from casetide.llm.batches import make_batch_udf, sanitize_text
from casetide.llm.qgrams import GAP, PassageIndex
from casetide.workspace import checkpoint_with_count

LEAKS_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))
NUM_SALT_BUCKETS = 64
_SPACE = ord(" ")


@dataclass(frozen=True)
class LeakRule:
    """Criteria for deciding whether a document contains a benchmark item.

    Both texts are case-folded, and each run of non-alphanumeric characters is collapsed to one
    space. An item is split into passages of ``passage_chars`` with 50% overlap; a shorter item is
    one passage. The item has leaked if any passage matches with at most ``error_rate`` edits per
    character. Items shorter than ``min_chars`` are ignored because they would match by chance.

    ``q`` is the q-gram length and must be well below 1 / ``error_rate``. ``shard_passages`` limits
    the size of each index (about 50 MB by default), and ``broadcast_hits`` limits the number of
    hits to broadcast (about 25 MB by default). Neither limit affects the result.
    """

    passage_chars: int = 64
    error_rate: float = 0.08
    min_chars: int = 24
    q: int = 8
    shard_passages: int = 18_000
    broadcast_hits: int = 100_000

    def __post_init__(self):
        lengths = range(self.min_chars, self.passage_chars + 1)
        if not lengths or any(
            m < self.q * (int(m * self.error_rate) + 1) for m in lengths
        ):
            raise ValueError(
                "the edits allowed must leave one q-gram of every passage whole"
            )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    text_col: str = "text",
) -> DataFrame:
    """Add a ``leaks`` column listing the benchmark items found anywhere in each document.

    Each entry has an ``item_id`` and the ``edits`` of its best passage, sorted by ``item_id``.

    ``benchmark_df`` has ``item_id`` and ``text``. Null texts on either side are treated as empty
    and never match. Items that share an id, including null, are reported once. All documents are
    kept, including duplicates, and an existing ``leaks`` column is replaced.
    """

    def is_best_match(leak: Column, index: Column) -> Column:
        return (index == 0) | ~leak["item_id"].eqNullSafe(
            F.get("leaks", index - 1)["item_id"]
        )

    leaks_df = _with_leaks(docs_df, benchmark_df, rule, text_col).withColumn(
        "leaks", F.sort_array("leaks")
    )
    annotated_row = F.col("row").withField("leaks", F.filter("leaks", is_best_match))
    return leaks_df.withColumn("row", annotated_row).select("row.*")


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` finds a match, leaving the columns unchanged."""
    return (
        _with_leaks(docs_df, benchmark_df, rule, text_col)
        .where(F.size("leaks") == 0)
        .select("row.*")
    )


def _with_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule, text_col: str
) -> DataFrame:
    """Return each document as a ``row`` struct with the ``leaks`` found across all shards."""
    rows = docs_df.select(
        F.struct("*").alias("row"), sanitize_text(text_col).alias("text")
    )
    shard_leaks = empty_leaks = F.array().cast(from_arrow_type(LEAKS_TYPE))
    checkpoints = []
    for shard_index, next_shard_leaks in enumerate(
        _iter_shard_leak_columns(benchmark_df, rule)
    ):
        # Run one pass per shard, so that a worker never holds more than one index.
        if shard_index:
            hits = rows.select(
                _text_hash().alias("digest"), F.explode(shard_leaks).alias("leak")
            )
            checkpoints.append(checkpoint_with_count(hits.distinct()))
        shard_leaks = next_shard_leaks
    if not checkpoints:
        return rows.select("row", shard_leaks.alias("leaks"))
    hits = reduce(DataFrame.union, [hits for hits, _ in checkpoints])
    can_broadcast = sum(n_hits for _, n_hits in checkpoints) <= rule.broadcast_hits
    joined_df = (_broadcast_join_hits if can_broadcast else _salted_join_hits)(
        rows, hits
    )
    return joined_df.select(
        "row", F.concat(F.coalesce("hits", empty_leaks), shard_leaks).alias("leaks")
    )


def _broadcast_join_hits(rows: DataFrame, hits: DataFrame) -> DataFrame:
    """Left join ``hits`` to ``rows`` on text hash. The hits must be small enough to broadcast."""
    hits_by_digest = defaultdict(list)
    for digest, leak in hits.collect():
        hits_by_digest[bytes(digest)].append(tuple(leak))

    def lookup_hits(digests: pa.Array) -> pa.Array:
        return pa.array(map(hits_by_digest.get, digests.to_pylist()), LEAKS_TYPE)

    return rows.withColumn(
        "hits", make_batch_udf(rows.sparkSession, lookup_hits, LEAKS_TYPE)(_text_hash())
    )


def _salted_join_hits(rows: DataFrame, hits: DataFrame) -> DataFrame:
    """Left join ``hits`` to ``rows`` on text hash, salted to reduce skew from duplicate texts."""
    replicated_hits_df = (
        hits.groupBy("digest")
        .agg(F.collect_list("leak").alias("hits"))
        .withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
        )
    )
    salted_df = rows.withColumns(
        {"digest": _text_hash(), "lane": F.spark_partition_id() % NUM_SALT_BUCKETS}
    )
    return salted_df.join(replicated_hits_df.hint("merge"), ["digest", "lane"], "left")


def _text_hash() -> Column:
    return F.unhex(F.sha2("text", 256))


def _iter_shard_leak_columns(
    benchmark_df: DataFrame, rule: LeakRule
) -> Iterator[Column]:
    for shard in batched(_passages(benchmark_df, rule), rule.shard_passages):
        finder = _LeakFinder(shard, rule, _folding_table())
        yield make_batch_udf(benchmark_df.sparkSession, finder.find, LEAKS_TYPE)(
            F.col("text")
        )


def _passages(
    benchmark_df: DataFrame, rule: LeakRule
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield ``(item_id, passage)`` pairs, fetching the benchmark one partition at a time."""
    items_df = benchmark_df.select(F.col("item_id").cast("long"), sanitize_text("text"))
    for item_id, text in items_df.toLocalIterator():
        normalized = _normalize_text(f" {text} ", _folding_table())[1:-1]
        if len(normalized) >= rule.min_chars:
            last_start = max(len(normalized) - rule.passage_chars, 0)
            for start in [*range(0, last_start, rule.passage_chars // 2), last_start]:
                yield item_id, normalized[start : start + rule.passage_chars]


@cache
def _folding_table() -> np.ndarray:
    """Build a lookup table that maps every non-alphanumeric code point to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.char.isalnum(code_points.view("U1")), code_points, _SPACE)


def _normalize_text(text: str, folding_table: np.ndarray) -> np.ndarray:
    folded = folding_table.take(
        np.frombuffer(text.casefold().encode("utf-32-le"), "<u4")
    )
    keep_mask = folded != _SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[:1] = True
    return folded[keep_mask]


class _LeakFinder:
    def __init__(self, shard: tuple, rule: LeakRule, folding_table: np.ndarray):
        self._item_ids, passages = zip(*shard)
        self._index = PassageIndex(passages, rule.error_rate, rule.q)
        self._folding_table = folding_table

    def find(self, texts: pa.Array) -> pa.Array:
        separator = np.full(self._index.max_edits + 1, GAP, np.uint32)
        docs = [
            _normalize_text(text, self._folding_table) for text in texts.to_pylist()
        ]
        end_offsets = np.cumsum([len(doc) + len(separator) for doc in docs])
        concatenated = np.concatenate(
            [part for doc in docs for part in (doc, separator)]
        )
        min_edits = defaultdict(dict)
        for passages, ends, edits in self._index.matches(concatenated):
            doc_indices = np.searchsorted(end_offsets, ends)
            for doc_idx, passage, n_edits in zip(
                doc_indices.tolist(), passages.tolist(), edits.tolist()
            ):
                leaks = min_edits[doc_idx]
                item_id = self._item_ids[passage]
                leaks[item_id] = min(n_edits, leaks.get(item_id, n_edits))
        return pa.array(
            [list(min_edits[doc_idx].items()) for doc_idx in range(len(texts))],
            LEAKS_TYPE,
        )
