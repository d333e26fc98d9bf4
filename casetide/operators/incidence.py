"""Incidence rates relative to population.

Reports are aggregated by day or week and then joined to the register on ``municipality_code``.
Only registered municipalities with a positive population are included. The register grows with the
data, so Spark decides whether to broadcast it based on its size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetide.definitions import ALERT_THRESHOLD, CODE_COLUMN, MEASURES
from casetide.functions.measures import is_measure, per_100k, meets_incidence_threshold
from casetide.operators.daily import (
    aggregate_daily_cases,
    aggregate_daily_counts,
    aggregate_weekly_cases,
)
from casetide.operators.trends import peak_date
from casetide.operators.windows import window_sums


def filter_populated(register: DataFrame) -> DataFrame:
    """Keep register entries with a positive population, for which a rate is defined."""
    return register.filter(F.col("population") > 0)


def compute_weekly_incidence(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Return weekly ``cases`` and ``cases_per_100k`` per municipality, with register columns."""
    weekly = aggregate_weekly_cases(reports, CODE_COLUMN).join(
        filter_populated(register), CODE_COLUMN
    )
    return weekly.withColumn("cases_per_100k", per_100k("cases"))


def find_weekly_hotspots(
    reports: DataFrame, register: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Return the municipality-weeks with at least ``threshold`` cases per 100,000 inhabitants."""
    weekly = compute_weekly_incidence(reports.filter(is_measure("cases")), register)
    return weekly.filter(meets_incidence_threshold("cases", threshold)).select(
        "week_start", CODE_COLUMN, "cases"
    )


def compute_rolling_incidence(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Compute rolling seven-day totals and rates per 100,000 inhabitants for each measure."""
    totals = window_sums(
        aggregate_daily_counts(reports, [CODE_COLUMN]), [CODE_COLUMN], MEASURES
    )
    rates = [per_100k(measure).alias(f"{measure}_per_100k") for measure in MEASURES]
    return totals.join(filter_populated(register), CODE_COLUMN).select(
        CODE_COLUMN, "window_date", "municipality", "province", *MEASURES, *rates
    )


def rank_weekly_top_municipalities(
    reports: DataFrame, register: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` municipalities by incidence for each province and week.

    Spark applies the limit in each task before the shuffle, so large provinces don't cause skew.
    """
    rank_window = Window.partitionBy("province", "week_start").orderBy(
        F.desc("cases_per_100k"), CODE_COLUMN
    )
    return (
        compute_weekly_incidence(reports, register)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "province",
            "week_start",
            "place",
            CODE_COLUMN,
            "municipality",
            "cases",
            "cases_per_100k",
        )
    )


def outbreak_episodes(
    reports: DataFrame, register: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Find runs of consecutive dates when a municipality's 7-day incidence met ``threshold``."""
    daily = aggregate_daily_cases(reports.filter(is_measure("cases")), CODE_COLUMN)
    row_number = F.row_number().over(
        Window.partitionBy(CODE_COLUMN).orderBy("window_date")
    )
    return (
        window_sums(daily, [CODE_COLUMN], ["cases"])
        .join(filter_populated(register), CODE_COLUMN)
        .filter(meets_incidence_threshold("cases", threshold))
        # Gaps and islands: date minus row number is constant within a run of consecutive dates.
        .withColumn("run", F.date_sub("window_date", row_number))
        .groupBy(CODE_COLUMN, "run")
        .agg(
            F.min("window_date").alias("start_date"),
            F.max("window_date").alias("end_date"),
            F.count("*").alias("n_days"),
            peak_date("window_date", "cases"),
            F.max("cases").alias("peak_cases"),
        )
        .drop("run")
    )
