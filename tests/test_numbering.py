import pytest
from pyspark.sql import functions as F

from casetide.operators.numbering import number_rows
from tests.rows import collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_row_numbers_are_consecutive_with_skewed_duplicate_keys(spark):
    is_duplicate = F.col("id") % 3 > 0
    df = spark.range(0, 3_000, numPartitions=12).select(
        F.when(is_duplicate, 0).otherwise(F.col("id") % 7).alias("group"),
        F.when(is_duplicate, 50).otherwise(F.col("id") % 101).alias("value"),
    )
    numbered_rows = collect_sorted(number_rows(df, "number", ["value"], ["group"]))
    assert [row[:2] for row in numbered_rows] == collect_sorted(df)
    for group in range(7):
        numbers = [
            number for row_group, _, number in numbered_rows if row_group == group
        ]
        assert numbers == list(range(1, len(numbers) + 1))
    globally_numbered_rows = collect_sorted(
        number_rows(df, "number", ["group", "value"])
    )
    assert [number for *_, number in globally_numbered_rows] == list(range(1, 3_001))


def test_duplicates_from_single_input_partition_are_spread_across_partitions(spark):
    duplicates_df = spark.range(0, 3_000, numPartitions=1).select(
        F.lit(50).alias("value")
    )
    partition_counts_df = (
        number_rows(duplicates_df, "number", ["value"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(collect_sorted(partition_counts_df, "count")) < (1_000,)
