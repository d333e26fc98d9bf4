"""Approximate aggregations using mergeable sketches of bounded size.

For sliding windows, one sketch is built per date and the sketches are merged, so only the sketches
are replicated across the seven windows rather than the input rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.functions.dates import (
    event_seconds,
    ntz_to_epoch_seconds,
    explode_window_dates,
)
from casetide.operators.daily import aggregate_daily_cases

# A KLL sketch of this size has a rank error of about 0.07%.
KLL_SIZE = 4_096
MERGE_SALT_BUCKETS = 256
# A HyperLogLog sketch with 2^14 registers has a relative error of about 0.8%.
HLL_LOG_REGISTERS = 14
# The rank error of ``percentile_approx`` is at most the inverse of this value.
PERCENTILE_ACCURACY = 2_000


def approx_case_quantiles(
    reports: DataFrame, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of daily cases across all municipalities per 7-day sliding window.

    Each task sees too few values per date for a sketch to compress them. The partial sketches are
    therefore merged within salt buckets first, so no single task receives all values for a date.
    """
    ranks = F.lit([percent / 100 for percent in percents])
    merged_sketch = F.kll_merge_agg_bigint("sketch", KLL_SIZE)
    quantiles = [
        F.col("quantiles")[i].alias(f"p{pct}") for i, pct in enumerate(percents)
    ]
    return (
        aggregate_daily_cases(reports)
        .withColumn("lane", F.spark_partition_id() % MERGE_SALT_BUCKETS)
        .groupBy("report_date", "lane")
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_bigint("cases", KLL_SIZE).alias("sketch"),
        )
        .withColumn("window_date", explode_window_dates("report_date"))
        .groupBy("window_date")
        .agg(
            F.sum("n").alias("n_values"),
            F.kll_sketch_get_quantile_bigint(merged_sketch, ranks).alias("quantiles"),
        )
        .select("window_date", "n_values", *quantiles)
    )


def approx_affected_municipalities(reports: DataFrame) -> DataFrame:
    """Estimate distinct named municipalities with a positive count per province, type and window."""
    municipality_sketch = F.hll_sketch_agg("municipality", HLL_LOG_REGISTERS)
    return (
        reports.filter((F.col("number") > 0) & (F.col("municipality") != ""))
        .groupBy("province", "report_type", "report_date")
        .agg(F.count("*").alias("n"), municipality_sketch.alias("sketch"))
        .withColumn("window_date", explode_window_dates("report_date"))
        .groupBy("province", "report_type", "window_date")
        .agg(
            F.sum("n").alias("n_reports"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_municipalities"),
        )
    )


def approx_delay_quantiles(
    reports: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the seconds from event time to arrival per province and month."""
    delay = ntz_to_epoch_seconds(F.col("received_at")) - event_seconds("report_date")
    ranks = [percent / 100 for percent in percents]
    quantiles = [
        F.col("delays")[i].alias(f"p{pct}_seconds") for i, pct in enumerate(percents)
    ]
    return (
        reports.select(
            "province",
            F.trunc("report_date", "month").alias("report_month"),
            delay.alias("delay"),
        )
        .groupBy("province", "report_month")
        .agg(
            F.count("*").alias("n_reports"),
            F.percentile_approx("delay", ranks, PERCENTILE_ACCURACY).alias("delays"),
        )
        .select("province", "report_month", "n_reports", *quantiles)
    )
