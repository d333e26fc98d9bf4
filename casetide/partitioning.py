"""Partitioning and join helpers for cases where file sizes or data skew mislead Spark's planner."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.workspace import checkpoint_with_count

BROADCAST_BYTES = 16 * 2**20
# A Spark row uses one slot of this size per column and one for the null bitmap, plus string data.
SLOT_BYTES = 8
LANES = 4_096
FOLD_ROWS = 250_000
# Sorts and window functions use a few hundred megabytes of memory for this many daily rows.
TASK_ROWS = 500_000
SHORT_LINE_BYTES = 40

Aggregate = Callable[[Column | str], Column]


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has at most half as many splits as cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def estimate_row_count(df: DataFrame) -> int:
    """Estimate the row count of ``df``'s source files from Parquet footers or text file sizes."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    total = 0
    for source in map(sources.apply, range(sources.size())):
        if source.nodeName() == "LogicalRelation":
            relation = source.relation()
            if relation.toString() == "parquet":
                total += df.sparkSession._jsparkSession.baseRelationToDataFrame(
                    relation
                ).count()
            elif relation.toString() in ("csv", "text"):
                total += relation.sizeInBytes() // SHORT_LINE_BYTES
    return total


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None, always: bool = False
) -> DataFrame:
    """Repartition by ``keys`` into one partition per ``TASK_ROWS`` rows.

    ``n_rows`` defaults to ``estimate_row_count``. Spark sizes tasks by compressed shuffle bytes,
    which are a twentieth or less of the memory that sorts and window functions need for these rows.
    Input that needs no more tasks than there are cores is returned unchanged, unless ``always`` is
    set, in which case Spark chooses the partition count.
    """
    n_tasks = -(-(estimate_row_count(df) if n_rows is None else n_rows) // TASK_ROWS)
    if n_tasks > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(n_tasks, *keys)
    return df.repartition(*keys) if always else df


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.Table]:
    """Combine a task's record batches into non-empty tables of about ``block_rows`` rows."""
    block, n_rows = [], 0
    for batch in batches:
        block.append(batch)
        n_rows += len(batch)
        if n_rows >= block_rows:
            yield pa.Table.from_batches(block)
            block, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(block)


def pre_aggregate_blocks(
    df: DataFrame, keys: Sequence[str], aggregations: Mapping[str, str]
) -> DataFrame:
    """Pre-aggregate each partition by key in blocks, using ``sum``, ``min`` or ``max`` per column.

    Like Spark's partial aggregation, this reduces hot keys before a shuffle. Unlike it, this holds
    only one block in memory at a time and can precede any stateful streaming operator.
    """
    projected = df.select(*keys, *aggregations)
    names, block_rows = projected.columns, FOLD_ROWS

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(batches, block_rows):
            groups = block.group_by(keys, use_threads=False)
            yield from groups.aggregate(list(aggregations.items())).rename_columns(
                names
            ).to_batches()

    return projected.mapInArrow(aggregate_batches, projected.schema.toNullable())


def pre_aggregate_and_repartition(
    df: DataFrame,
    aggregations: Mapping[str, str],
    partition_keys: Sequence[str],
    n_rows: int | None = None,
) -> DataFrame:
    """Prepare ``df`` for a query that applies ``aggregations`` and groups by all other columns.

    Spark's partial aggregation holds the keys of an entire split in memory, and its final
    aggregation holds those of a task sized by compressed bytes. Large input is therefore
    pre-aggregated in blocks, then passed to ``repartition_by_row_count`` with ``partition_keys``,
    a subset of the grouping keys. Small input is returned unchanged.
    """
    n_rows = estimate_row_count(df) if n_rows is None else n_rows
    if n_rows <= TASK_ROWS * df.sparkSession.sparkContext.defaultParallelism:
        return df
    keys = [column for column in df.columns if column not in aggregations]
    return repartition_by_row_count(
        pre_aggregate_blocks(df, keys, aggregations), partition_keys, n_rows
    )


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast join if the measured size fits in ``max_bytes``, else a sort-merge join.

    Spark relies on file sizes, which for sorted Parquet can be a hundredth of the in-memory size.
    Measuring requires a flat schema and one extra scan of ``df``.
    """
    return df.hint("broadcast" if fits_in_memory(df, max_bytes) else "merge")


def fits_in_memory(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether a DataFrame with a flat schema takes at most ``max_bytes`` in memory."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    fixed_bytes = F.lit(SLOT_BYTES * (1 + len(df.columns)))
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_columns),
        fixed_bytes,
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def with_group_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    salt: str,
    n_buckets: int = LANES,
    **totals: tuple[Aggregate, Column | str],
) -> DataFrame:
    """Add group-level aggregates to each row, using salting to handle groups of any size.

    Each total is a ``(function, column)`` pair whose function, such as ``sum`` or ``min``, can also
    merge its own partial results. Groups are split into buckets by hashing the ``salt`` column, and
    only the per-bucket results are combined.
    """
    salted_keys = [*group_keys, "_lane"]
    salted = df.withColumn("_lane", F.pmod(F.xxhash64(salt), F.lit(n_buckets)))
    partial_aggs = [
        agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items()
    ]
    partials = salted.groupBy(*salted_keys).agg(*partial_aggs)
    group_window = Window.partitionBy(*group_keys)
    combined = partials.withColumns(
        {name: agg_fn(name).over(group_window) for name, (agg_fn, _) in totals.items()}
    )
    return salted.join(combined, salted_keys).select(*df.columns, *totals)


def salted_join(
    left: DataFrame, right: DataFrame, key: str, bucket_rows: int
) -> DataFrame:
    """Inner join with salting, so that no single task produces all row pairs of a skewed key.

    On each side, the rows of a skewed key are hashed into buckets of about ``bucket_rows`` rows,
    and every pair of buckets gets its own join key. Detecting skewed keys requires one extra scan
    of both sides.
    """
    sides = {"_left": left, "_right": right}
    tagged_keys = [
        df.select(key, F.lit(name).alias("side")) for name, df in sides.items()
    ]
    bucket_counts = [
        F.ceil(F.count_if(F.col("side") == name) / bucket_rows).alias(name)
        for name in sides
    ]
    buckets_per_key = DataFrame.union(*tagged_keys).groupBy(key).agg(*bucket_counts)
    skewed_keys, n_skewed = checkpoint_with_count(
        buckets_per_key.filter(F.greatest(*sides) > 1)
    )
    # Force a sort-merge join: Spark would size an exploded side by its pre-explode rows and
    # broadcast it.
    if not n_skewed:
        return left.hint("merge").join(right, key)
    skewed_keys = broadcast_if_small(skewed_keys)

    def add_salt(side: str, other_side: str) -> DataFrame:
        bucket = F.pmod(F.xxhash64(*sides[side].columns), F.greatest(side, F.lit(1)))
        other_buckets = F.explode(
            F.sequence(F.lit(0), F.greatest(other_side, F.lit(1)) - 1)
        )
        with_bucket_counts = sides[side].join(skewed_keys, key, "left")
        return with_bucket_counts.withColumn(side, bucket).withColumn(
            other_side, other_buckets
        )

    salted_left = add_salt("_left", "_right").hint("merge")
    return salted_left.join(add_salt("_right", "_left"), [key, *sides]).drop(*sides)
