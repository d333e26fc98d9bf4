"""Approximate nearest neighbours by inner product.

Vectors are hash-partitioned by id into shards of bounded size, each with its own LSH forest, so
clusters of similar vectors cannot cause task skew. Queries are replicated to every shard in blocks
of bounded size, and only each shard's top results are merged.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.llm.forest import LshForest


@dataclass(frozen=True)
class SearchConfig:
    """Settings for nearest neighbour search.

    ``recall`` is the minimum probability of finding each true neighbour; 1 makes the search exact.
    ``block_bytes`` is the approximate size of a shard with its trees, and of a query block with its
    results.
    """

    recall: float = 0.95
    n_trees: int = 128
    block_bytes: int = 64 * 2**20
    seed: int = 0


def find_nearest_neighbours(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product for each query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product in double
    precision. Ties are broken by the smaller id. A query's candidates are all vectors with the same
    dimension and a different id; if there are fewer than ``k``, all are returned.

    Rows are dropped if their id is null, or their vector is null, zero or has a null or non-finite
    component. Rows are deduplicated by id, keeping the lexicographically greatest vector. Other
    columns are ignored.
    """
    queries_df, vectors_df = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (queries_df, vectors_df)
    )
    n_shards = _estimate_num_blocks(vectors_df, 12 * config.n_trees, config.block_bytes)
    parallelism = vectors_df.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        _estimate_num_blocks(queries_df, 24 * k, config.block_bytes),
        parallelism // n_shards,
    )

    def group_by_shard_and_block(df: DataFrame, shard: Column, block: Column):
        keyed_df = df.select(
            "*",
            F.size("vector").alias("length"),
            shard.alias("shard"),
            block.alias("block"),
        )
        return keyed_df.groupBy("length", "shard", "block")

    def search_group(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return _search_shard(query_table, vector_table, k, config)

    candidates_df = (
        group_by_shard_and_block(
            _deduplicate_by_id(queries_df), _explode_range(n_shards), _one_of(n_blocks)
        )
        .cogroup(
            group_by_shard_and_block(
                _deduplicate_by_id(vectors_df),
                _one_of(n_shards),
                _explode_range(n_blocks),
            )
        )
        .applyInArrow(search_group, "query_id long, vec_id long, score double")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return candidates_df.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return (
        df.select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
        )
        .filter(F.col("id").isNotNull())
        .filter(is_finite & F.exists("vector", lambda value: value != 0))
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(F.max("vector").alias("vector"))


def _estimate_num_blocks(df: DataFrame, extra_row_bytes: int, block_bytes: int) -> int:
    total_bytes = df.agg(F.sum(8 * F.size("vector") + extra_row_bytes)).first()[0]
    return math.ceil((total_bytes or 1) / block_bytes)


def _one_of(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_buckets)).cast("int")


def _explode_range(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _search_shard(
    query_table: pa.Table, vector_table: pa.Table, k: int, config: SearchConfig
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(query_table) and len(vector_table):
        forest = LshForest(
            *_to_ids_and_matrix(vector_table), config.n_trees, config.seed
        )
        for query_id, query in zip(*_to_ids_and_matrix(query_table)):
            ids, scores = forest.search(query_id, query, k, config.recall)
            results.append((np.full_like(ids, query_id), ids, scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)
