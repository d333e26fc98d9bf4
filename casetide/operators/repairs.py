"""Time series and statistics corrected for data quality issues in the feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetide.definitions import CODE_COLUMN, MEASURES
from casetide.functions.measures import number, sum_columns
from casetide.operators.daily import aggregate_daily_cases, aggregate_daily_counts
from casetide.operators.names import match_names_to_register
from casetide.operators.quality import REPORT_IDENTITY
from casetide.operators.windows import date_ordered_window, window_statistics


def absorb_negative_counts(reports: DataFrame) -> DataFrame:
    """Make daily counts non-negative by subtracting each retraction from the latest prior days.

    The repaired running total is the minimum of the current and all later raw running totals,
    floored at 0.
    """
    keys = ["municipality", "report_type"]
    # A running minimum in descending date order takes linear time, whereas Spark rescans an
    # unbounded following frame for every row.
    descending_window = Window.partitionBy(*keys).orderBy(F.desc("report_date"))
    total = F.col("repaired_total")
    previous_total = F.greatest(
        F.least(total, F.col("raw_total") - F.col("raw_count")), F.lit(0)
    )
    return (
        reports.groupBy(*keys, "report_date")
        .agg(F.sum(number()).alias("raw_count"))
        .withColumn("raw_total", F.sum("raw_count").over(date_ordered_window(*keys)))
        .withColumn(
            "repaired_total",
            F.greatest(F.min("raw_total").over(descending_window), F.lit(0)),
        )
        .withColumn("repaired_count", total - previous_total)
        .select(
            *keys,
            "report_date",
            "raw_count",
            "raw_total",
            "repaired_count",
            "repaired_total"
        )
    )


def redistribute_backlogs(reports: DataFrame) -> DataFrame:
    """Distribute each reported day's cases evenly over that day and the preceding reporting gap.

    The allocations are integers that sum to the original count, with the remainder assigned to the
    latest dates. Days without a positive count are unchanged.
    """
    gap = F.datediff(
        "report_date", F.lag("report_date").over(date_ordered_window("municipality"))
    )
    n_dates = F.coalesce(F.when(F.col("cases") > 0, gap), F.lit(1))
    return (
        aggregate_daily_cases(reports)
        .withColumn("n_dates", n_dates)
        .withColumn("back", F.explode(F.sequence(F.lit(0), F.col("n_dates") - 1)))
        .select(
            "municipality",
            F.date_sub("report_date", "back").alias("calendar_date"),
            "report_date",
            F.expr("cases div n_dates + int(back < cases % n_dates)").alias("cases"),
        )
    )


def compute_cleaned_statistics(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Compute window statistics after deduplicating reports and correcting misspelled names.

    A reported name is replaced by the official name of its closest register entry if that match is
    unique. All other names are unchanged.
    """
    official_names = (
        match_names_to_register(reports, register)
        .filter(F.col("n_candidates") == 1)
        .join(register, CODE_COLUMN)
        .selectExpr("reported_name as municipality", "municipality as official")
    )
    daily = (
        aggregate_daily_counts(reports.select(REPORT_IDENTITY).distinct())
        .join(official_names, "municipality", "left")
        .groupBy(
            F.coalesce("official", "municipality").alias("municipality"), "report_date"
        )
        .agg(*sum_columns(MEASURES))
    )
    return window_statistics(daily)
