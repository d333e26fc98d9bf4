"""Queries for each stage of the daily aggregation and sliding window pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.definitions import MEASURE_LABELS, MEASURES
from casetide.functions.dates import date_at_offset
from casetide.operators import daily, windows
from casetide.plans import sql
from casetide.sources.tables import case_reports

WINDOW_KEYS = ["municipality", "window_date"]


def route_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot each report's count into the measure column for its report type."""
    return daily.pivot_measures(case_reports(spark, tables_dir))


MEASURE_COLUMN_EXPRS = ", ".join(
    f"if(report_type = '{label}', coalesce(number, 0), 0)::BIGINT AS {measure}"
    for measure, label in MEASURE_LABELS.items()
)
ROUTE_MEASURES_SQL = f"""
WITH {sql.REPORTS_CTE} SELECT report_date, municipality, province, {MEASURE_COLUMN_EXPRS} FROM reports
"""


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the three measures per municipality and reported day."""
    return daily.aggregate_daily_counts_with_province(case_reports(spark, tables_dir))


DAILY_COUNTS_SQL = f"WITH {sql.DAILY_CTES} SELECT * FROM daily"


def assign_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add each report's event time: the start of its report date, in epoch milliseconds."""
    reports = windows.with_event_time(case_reports(spark, tables_dir))
    event_ms = F.unix_millis("event_time").alias("event_time_ms")
    return reports.select(
        "municipality", "report_date", "report_type", "number", event_ms
    )


ASSIGN_EVENT_TIME_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT municipality, report_date, report_type, number, {sql.EVENT_TIME_SECONDS} * 1000 AS event_time_ms
FROM reports
"""


def sliding_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the daily rows in each window, for tracing a published figure to its inputs."""
    daily_rows = windows.with_event_time(
        daily.aggregate_daily_counts(case_reports(spark, tables_dir))
    )
    return daily_rows.withColumn("window", windows.event_window()).select(
        "municipality",
        date_at_offset("window.end").alias("window_date"),
        "report_date",
        *MEASURES,
    )


SLIDING_WINDOWS_SQL = f"""
WITH {sql.DAILY_CTES}
SELECT municipality, window_date, report_date, hospital_admissions, cases, deaths
FROM {sql.explode_into_windows("daily")}
"""


def window_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute counts, means and standard deviations per municipality and 7-day sliding window."""
    return windows.compute_window_statistics(case_reports(spark, tables_dir))


WINDOW_STATISTICS_SQL = f"WITH {sql.DAILY_CTES} {sql.windows(carried=['province'])}"


def latest_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest reported day in each window, with its province and counts."""
    return window_statistics(spark, tables_dir).select(
        *WINDOW_KEYS, "date", "province", *MEASURES
    )


LATEST_IN_WINDOW_SQL = f"""
SELECT municipality, window_date, date, province, hospital_admissions, cases, deaths
FROM ({WINDOW_STATISTICS_SQL})
"""


def rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each measure's mean over a window's reported days, truncated to an integer."""
    statistics = windows.window_statistics(
        daily.aggregate_daily_counts(case_reports(spark, tables_dir))
    )
    return statistics.select(
        *WINDOW_KEYS, "n_days", *[f"{measure}_avg" for measure in MEASURES]
    )


ROLLING_MEAN_SQL = f"""
SELECT municipality, window_date, n_days, hospital_admissions_avg, cases_avg, deaths_avg
FROM ({WINDOW_STATISTICS_SQL})
"""


def rolling_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each measure's truncated population stddev over a window's reported days."""
    statistics = windows.window_statistics(
        daily.aggregate_daily_counts(case_reports(spark, tables_dir))
    )
    return statistics.select(
        *WINDOW_KEYS, "n_days", *[f"{measure}_stddev" for measure in MEASURES]
    )


ROLLING_STDDEV_SQL = f"""
SELECT municipality, window_date, n_days, hospital_admissions_stddev, cases_stddev, deaths_stddev
FROM ({WINDOW_STATISTICS_SQL})
"""


def window_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each window's bounds and event times, for consumers that need epoch timestamps."""
    return windows.window_timestamps(case_reports(spark, tables_dir))


WINDOW_TIMESTAMPS_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT municipality, window_date,
       epoch_ms((window_date - 7)::TIMESTAMP) AS window_start_ms,
       epoch_ms(window_date::TIMESTAMP) AS window_end_ms,
       epoch_ms(window_date::TIMESTAMP) - 1 AS result_time_ms,
       min({sql.EVENT_TIME_SECONDS}) * 1000 AS first_event_ms,
       max({sql.EVENT_TIME_SECONDS}) * 1000 AS last_event_ms,
       count(*) AS n_reports
FROM {sql.explode_into_windows("reports")} GROUP BY municipality, window_date
"""


def rolling_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the 7-day rolling median and median absolute deviation of cases."""
    return windows.rolling_median(case_reports(spark, tables_dir))


ROLLING_MEDIAN_SQL = f"""
WITH {sql.DAILY_CTES}, centred AS (
    SELECT *, median(cases::DOUBLE) OVER (PARTITION BY municipality, window_date) AS cases_median
    FROM {sql.explode_into_windows("daily")}
)
SELECT municipality, window_date, count(*) AS n_days, cases_median,
       median(abs(cases - cases_median)) AS cases_mad
FROM centred GROUP BY municipality, window_date, cases_median
"""
