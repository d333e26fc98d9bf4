"""Consecutive row numbering without sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.workspace import checkpoint


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each group consecutively from 1, ascending by ``order_by``.

    Rows are range-partitioned and sorted. A row's number is its position within its group and
    partition, plus the group's row count in earlier partitions. A unique ID breaks ties, so even
    heavily duplicated rows spread across partitions. The IDs are checkpointed because a retried
    task could generate different ones.
    """
    sort_key = [*group_by, *order_by, "_id"]
    sorted_rows = checkpoint(
        checkpoint(df.withColumn("_id", F.monotonically_increasing_id()))
        .repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    # This has at most one row per group and partition, regardless of group size.
    partition_stats = sorted_rows.groupBy(*group_by, "_range").agg(
        F.count("*").alias("rows"), F.max("_place").alias("last_place")
    )
    if group_by:
        cumulative_count = F.sum("rows").over(
            Window.partitionBy(*group_by).orderBy("_range")
        )
        offsets = partition_stats.select(
            *group_by, "_range", (cumulative_count - F.col("last_place")).alias("_by")
        )
        with_offsets = sorted_rows.join(offsets, [*group_by, "_range"])
    else:
        with_offsets = sorted_rows.withColumn("_by", _range_offset(partition_stats))
    return with_offsets.select(
        *df.columns, (F.col("_place") + F.col("_by")).alias(output_col)
    )


def _range_offset(partition_stats: DataFrame) -> Column:
    """Return the row number offset for each partition of an ungrouped table.

    There is only one offset per partition, so they are few enough to look up in an array literal.
    """
    offsets, cumulative_count = {}, 0
    for partition_id, n_rows, last_position in sorted(partition_stats.collect()):
        cumulative_count += n_rows
        offsets[partition_id] = cumulative_count - last_position
    offset_lookup = [
        offsets.get(partition_id, 0)
        for partition_id in range(max(offsets, default=0) + 1)
    ]
    return F.get(F.lit(offset_lookup), F.col("_range"))
