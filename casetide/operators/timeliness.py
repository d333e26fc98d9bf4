"""Report timeliness: arrival delays, point-in-time counts and nowcasts."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.definitions import MEASURES, WINDOW_DAYS
from casetide.functions.measures import (
    is_measure,
    number,
    safe_divide,
    count_for_measure,
    sum_columns,
)
from casetide.operators.daily import aggregate_daily_cases
from casetide.operators.windows import date_range_window
from casetide.partitioning import pre_aggregate_and_repartition

LATENESS_THRESHOLDS_DAYS = (0, 1, 2, 3, 7, 14, 28)


def received_date() -> Column:
    """Return the UTC date on which a report arrived."""
    return F.col("received_at").cast("date")


def delay_days() -> Column:
    """Return the days from report date to arrival, or 0 for a future-dated report."""
    return F.greatest(F.datediff(received_date(), "report_date"), F.lit(0))


def missed_windows(max_report_date: Column, lateness_days: Column | int = 0) -> Column:
    """Count a report's windows that had closed by the time the feed reached ``max_report_date``."""
    days_late = F.datediff(max_report_date, "report_date") - lateness_days
    return F.least(F.greatest(days_late, F.lit(0)), F.lit(WINDOW_DAYS))


def daily_count_history(reports: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of daily counts, valid over ``[valid_from, valid_to)``."""
    keys = ["municipality", "report_date"]
    arrival_window = Window.partitionBy(*keys).orderBy("valid_from")
    has_change = F.greatest(*[F.col(measure) != 0 for measure in MEASURES])
    counts = [count_for_measure(measure).alias(measure) for measure in MEASURES]
    report_counts = reports.select(*keys, received_date().alias("valid_from"), *counts)
    return (
        pre_aggregate_and_repartition(
            report_counts, dict.fromkeys(MEASURES, "sum"), ["municipality"]
        )
        .groupBy(*keys, "valid_from")
        .agg(*sum_columns(MEASURES))
        .withColumn("arrival_no", F.row_number().over(arrival_window))
        .filter((F.col("arrival_no") == 1) | has_change)
        .select(
            *keys,
            "valid_from",
            F.lead("valid_from").over(arrival_window).alias("valid_to"),
            *[
                F.sum(measure).over(arrival_window).alias(measure)
                for measure in MEASURES
            ],
        )
    )


def daily_counts_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the snapshot of ``daily_count_history`` at the end of the ``as_of`` date."""
    is_valid = (F.col("valid_from") <= as_of) & F.coalesce(
        F.col("valid_to") > as_of, F.lit(True)
    )
    return history.filter(is_valid).drop("valid_from", "valid_to")


def reporting_delay_triangle(reports: DataFrame) -> DataFrame:
    """Compute the count added and cumulative share at each delay, per province, type and date."""
    keys = ["province", "report_type", "report_date"]
    running_window = Window.partitionBy(*keys).orderBy("delay_days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    known_total = F.sum("added").over(running_window)
    known_share = safe_divide(known_total, F.sum("added").over(full_window))
    return (
        reports.groupBy(*keys, delay_days().alias("delay_days"))
        .agg(F.count("*").alias("n_rows"), F.sum(number()).alias("added"))
        .withColumns({"known_total": known_total, "known_share": known_share})
    )


def lateness_loss(
    reports: DataFrame, thresholds: Sequence[int] = LATENESS_THRESHOLDS_DAYS
) -> DataFrame:
    """Count the reports a daily stream would drop from windows, per allowed lateness and type.

    Reports are first counted by type, report date and arrival date. The size of that aggregate is
    bounded by the date range, and it is replayed in arrival order for each lateness threshold.
    """
    earlier_arrivals = date_range_window(
        Window.unboundedPreceding, -1, "lateness_days", dated_by="received_date"
    )
    max_report_date = F.max("report_date").over(earlier_arrivals)
    n_rows, n_missed = F.col("rows"), F.col("missed")
    return (
        reports.groupBy(
            "report_type", "report_date", received_date().alias("received_date")
        )
        .agg(F.count("*").alias("rows"))
        .withColumn("lateness_days", F.explode(F.lit(list(thresholds))))
        .withColumn("missed", missed_windows(max_report_date, F.col("lateness_days")))
        .groupBy("lateness_days", "report_type")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(n_rows * n_missed.between(1, WINDOW_DAYS - 1).cast("int")).alias(
                "partly_lost"
            ),
            F.sum(n_rows * (n_missed == WINDOW_DAYS).cast("int")).alias("wholly_lost"),
            F.sum(n_rows * n_missed).alias("missed_windows"),
        )
    )


def nowcast_cases(
    reports: DataFrame, as_of: date, recent_days: int = 14, maturity_days: int = 28
) -> DataFrame:
    """Nowcast recent cases by dividing the counts known on ``as_of`` by expected completeness.

    A province's ``completeness`` at a given age is estimated from dates at least ``maturity_days``
    old, as the share of their cases that had arrived by that age.
    """
    known_reports = reports.filter(is_measure("cases") & (received_date() <= as_of))
    mature_reports = known_reports.filter(
        F.col("report_date") <= as_of - timedelta(maturity_days)
    )
    arrived = F.sum(F.when(F.col("delay") <= F.col("age"), F.col("cases")))
    completeness = (
        mature_reports.filter(delay_days() <= maturity_days)
        .groupBy("province", delay_days().alias("delay"))
        .agg(F.sum(number()).alias("cases"))
        .withColumn("age", F.explode(F.lit(list(range(recent_days)))))
        .groupBy("province", F.date_sub(F.lit(as_of), "age").alias("report_date"))
        .agg(
            F.when(arrived > 0, safe_divide(arrived, F.sum("cases"))).alias(
                "completeness"
            )
        )
    )
    keys = ["province", "municipality", "report_date"]
    return (
        known_reports.filter(
            F.col("report_date").between(as_of - timedelta(recent_days - 1), as_of)
        )
        .groupBy(*keys)
        .agg(F.sum(number()).alias("known_cases"))
        .join(completeness, ["province", "report_date"], "left")
        .select(*keys, "known_cases", "completeness")
        .withColumn("nowcast", F.col("known_cases") / F.col("completeness"))
    )


def nowcast_backtest(
    reports: DataFrame, as_of: date, recent_days: int = 14
) -> DataFrame:
    """Compare known and nowcast cases on ``as_of`` with final counts, per province and recent date.

    Both ``_error`` columns are relative to ``final_cases``, and are null unless it is positive.
    """
    keys = ["province", "report_date"]
    grouped_nowcasts = nowcast_cases(reports, as_of, recent_days).groupBy(*keys)
    is_recent = F.col("report_date").between(as_of - timedelta(recent_days - 1), as_of)
    final_cases = F.col("final_cases")
    return (
        aggregate_daily_cases(
            reports.filter(is_measure("cases") & is_recent), "province"
        )
        .withColumnRenamed("cases", "final_cases")
        .join(
            grouped_nowcasts.agg(*sum_columns(["known_cases", "nowcast"])), keys, "left"
        )
        .fillna({"known_cases": 0})
        .withColumn("known_error", safe_divide(F.col("known_cases"), final_cases) - 1)
        .withColumn("nowcast_error", safe_divide(F.col("nowcast"), final_cases) - 1)
    )
