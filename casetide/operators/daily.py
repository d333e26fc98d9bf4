"""Daily and weekly aggregation of reports.

These aggregations are the only steps that process individual reports. Each task partially
aggregates its rows before the shuffle, so even a municipality with a third of all reports causes
no skew downstream.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.definitions import MEASURES
from casetide.functions.dates import week_start
from casetide.functions.measures import sum_measures, count_for_measure, sum_columns
from casetide.partitioning import (
    pre_aggregate_and_repartition,
    repartition_by_row_count,
    estimate_row_count,
)


def pivot_measures(reports: DataFrame) -> DataFrame:
    """Pivot each report's count into its measure's column, with 0 in the other two."""
    measure_cols = [count_for_measure(measure).alias(measure) for measure in MEASURES]
    return reports.select("report_date", "municipality", "province", *measure_cols)


def aggregate_daily_counts(
    reports: DataFrame,
    keys: Sequence[str] = ("municipality",),
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Sum the measures by key and ``report_date``.

    Any report produces a row for its day, even if it has no count or is of another type.
    Duplicate reports are summed, and negative counts reduce the total.
    """
    return reports.groupBy(*keys, "report_date").agg(*sum_measures(measures))


def aggregate_daily_cases(reports: DataFrame, key: str = "municipality") -> DataFrame:
    """Return ``aggregate_daily_counts`` for cases only."""
    return aggregate_daily_counts(reports, [key], ["cases"])


def aggregate_daily_counts_with_province(reports: DataFrame) -> DataFrame:
    """Return daily counts per municipality with the day's first non-empty province by code point.

    Aggregating a string column would make Spark sort all reports. The province is therefore used
    as a grouping key first and then selected from the aggregated rows, using the partitioning that
    the downstream sliding windows require.
    """
    province = F.coalesce(F.min(F.nullif("province", F.lit(""))), F.lit(""))
    keys = ["municipality", "province"]
    n_rows = estimate_row_count(reports)
    agg_funcs = dict.fromkeys(MEASURES, "sum")
    counts = pre_aggregate_and_repartition(
        pivot_measures(reports), agg_funcs, keys, n_rows
    )
    by_province = counts.groupBy(*keys, "report_date").agg(*sum_columns(MEASURES))
    return (
        repartition_by_row_count(by_province, ["municipality"], n_rows, always=True)
        .groupBy("municipality", "report_date")
        .agg(province.alias("province"), *sum_columns(MEASURES))
    )


def aggregate_weekly_counts(
    reports: DataFrame,
    keys: Sequence[str] = ("municipality",),
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Sum the measures by key and ``week_start`` for each Monday-to-Sunday week with reports."""
    week = week_start("report_date").alias("week_start")
    return reports.groupBy(*keys, week).agg(*sum_measures(measures))


def aggregate_weekly_cases(reports: DataFrame, key: str = "municipality") -> DataFrame:
    """Return ``aggregate_weekly_counts`` for cases only."""
    return aggregate_weekly_counts(reports, [key], ["cases"])
