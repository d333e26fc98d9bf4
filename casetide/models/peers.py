"""Approximate nearest-neighbour search for municipalities with similar incidence curves.

An inverted file (IVF) index avoids comparing all pairs. About sqrt(n) curves are sampled as
centroids. Each curve is indexed in its nearest centroid's cell (``members``) and probes the cells
of its few nearest centroids as a query (``visitors``). Both sides are compared in blocks, so a
skewed cell is spread across tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetide.definitions import CODE_COLUMN
from casetide.functions.measures import log_count
from casetide.operators.incidence import compute_weekly_incidence
from casetide.partitioning import salted_join
from casetide.workspace import checkpoint, checkpoint_with_count

# The centroids are the only curves collected to the driver and broadcast.
MAX_CENTROIDS = 16_384
CURVES_PER_BLOCK = 512
BLOCKS_PER_SALT_BUCKET = 16


def build_incidence_curves(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Build each municipality's ``curve`` of ln(1 + weekly incidence), with 0 for missing weeks.

    Weeks with no reports from any municipality are omitted, as they would not affect distances.
    """
    level = log_count("cases_per_100k").alias("level")
    weekly = checkpoint(
        compute_weekly_incidence(reports, register).select(
            CODE_COLUMN, "week_start", level
        )
    )
    # Safe to collect: one value per week.
    weeks = weekly.agg(F.sort_array(F.collect_set("week_start"))).first()[0]
    levels = F.map_from_entries(F.collect_list(F.struct("week_start", "level"))).alias(
        "levels"
    )
    curve = F.transform(
        F.lit(weeks).cast("array<date>"),
        lambda week: F.coalesce(F.col("levels")[week], F.lit(0.0)),
    )
    return (
        weekly.groupBy(CODE_COLUMN)
        .agg(levels)
        .select(CODE_COLUMN, curve.alias("curve"))
    )


def find_nearest_peers(curves: DataFrame, k: int = 5) -> DataFrame:
    """Find each municipality's approximate ``k`` nearest neighbours by Euclidean distance.

    ``place`` is the neighbour's rank, starting at 1 for the nearest.
    """
    curves, n_curves = checkpoint_with_count(curves)
    n_centroids = min(math.isqrt(n_curves), MAX_CENTROIDS)
    sampled = (
        curves.select("curve")
        .distinct()
        .orderBy(F.xxhash64("curve"))
        .limit(n_centroids)
    )
    sc = curves.sparkSession.sparkContext
    centroids = sc.broadcast(np.array([row.curve for row in sampled.collect()]))
    # Each cell contains its own centroid, so probing more than k cells yields at least k peers.
    n_probes = k + 3 * n_centroids.bit_length()

    @F.arrow_udf("array<bigint>")
    def find_nearest_cells(batch: pa.Array) -> pa.Array:
        blocks = np.split(
            _to_matrix(batch), range(CURVES_PER_BLOCK, len(batch), CURVES_PER_BLOCK)
        )
        ranked = (
            _squared_distances(block, centroids.value).argsort() for block in blocks
        )
        return pa.array([row for block in ranked for row in block[:, :n_probes].copy()])

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, candidates in zip(batch["visitors"], batch["members"]):
                yield _find_nearest_in_block(queries.values, candidates.values, k + 1)

    assigned = checkpoint(curves.withColumn("cells", find_nearest_cells("curve")))
    query_blocks = _pack_blocks(
        assigned.withColumn("cell", F.explode("cells")), "visitors"
    )
    candidate_blocks = _pack_blocks(
        assigned.withColumn("cell", F.col("cells")[0]), "members"
    )
    rank_window = Window.partitionBy(CODE_COLUMN).orderBy("distance", "peer_code")
    return (
        salted_join(query_blocks, candidate_blocks, "cell", BLOCKS_PER_SALT_BUCKET)
        .mapInArrow(
            search_blocks, f"{CODE_COLUMN} bigint, peer_code bigint, distance double"
        )
        .filter(F.col(CODE_COLUMN) != F.col("peer_code"))
        .select(
            CODE_COLUMN,
            F.row_number().over(rank_window).alias("place"),
            "peer_code",
            "distance",
        )
        .filter(F.col("place") <= k)
    )


def _pack_blocks(df: DataFrame, output_col: str) -> DataFrame:
    # Safe to broadcast: one row per cell, so at most MAX_CENTROIDS rows.
    block_counts = df.groupBy("cell").agg(
        F.ceil(F.count("*") / CURVES_PER_BLOCK).alias("n_blocks")
    )
    block_id = F.pmod(F.xxhash64(CODE_COLUMN), "n_blocks")
    grouped = df.join(F.broadcast(block_counts), "cell").groupBy("cell", block_id)
    packed = grouped.agg(
        F.collect_list(F.struct(CODE_COLUMN, "curve")).alias(output_col)
    )
    return checkpoint(packed.select("cell", output_col))


def _find_nearest_in_block(
    queries: pa.StructArray, candidates: pa.StructArray, k: int
) -> pa.RecordBatch:
    query_matrix, candidate_matrix = (
        _to_matrix(side.field("curve")) for side in (queries, candidates)
    )
    nearest = _squared_distances(query_matrix, candidate_matrix).argsort()[:, :k]
    return pa.record_batch(
        {
            CODE_COLUMN: np.repeat(queries.field(CODE_COLUMN), nearest.shape[1]),
            "peer_code": candidates.field(CODE_COLUMN).take(nearest.ravel()),
            "distance": np.linalg.norm(
                query_matrix[:, None] - candidate_matrix[nearest], axis=2
            ).ravel(),
        }
    )


def _to_matrix(curves: pa.ListArray) -> np.ndarray:
    return curves.flatten().to_numpy().reshape(len(curves), -1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        (left**2).sum(axis=1, keepdims=True)
        - 2 * left @ right.T
        + (right**2).sum(axis=1)
    )
