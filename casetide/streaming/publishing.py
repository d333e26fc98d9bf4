"""Streaming jobs that emit each result once the watermark passes it, then evict its state.

The watermark is driven by the max report date of all earlier batches, so a single report dated
far in the future closes every window before it.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casetide.definitions import MEASURES, STATISTIC_COLUMNS, WINDOW_DAYS
from casetide.functions.dates import (
    SECONDS_PER_DAY,
    date_at_offset,
    utc_midnight_seconds,
)
from casetide.functions.measures import sum_measures
from casetide.functions.moments import row_moment_sum_exprs, with_avg_and_stddev
from casetide.operators.daily import pivot_measures
from casetide.sources.published import VERBATIM_CSV
from casetide.sources.stored import StoredTable
from casetide.sources.tables import fill_null_names
from casetide.streaming.open_days import close_windows, day_columns
from casetide.streaming.runner import start_parquet_append, start_stateful_append

CLOSED_WINDOW_SCHEMA = (
    "municipality string, window_date date, n_days bigint, date date, province string, "
    + ", ".join(f"{column} bigint" for column in STATISTIC_COLUMNS)
)
WEEKLY_TOTALS_SCHEMA = "province string, week_start date, " + ", ".join(
    f"{column} bigint" for column in (*MEASURES, "n_reports")
)
# Spark's watermark starts at the epoch and would drop all earlier dates as late, so stream time is
# shifted forward by this many days. This maps 0001-01-01 to the epoch, aligning weeks to Mondays.
STREAM_TIME_SHIFT = 719_162


def with_date_watermark(reports: DataFrame, lateness_days: int) -> DataFrame:
    """Add the event-time column ``day_start`` with a watermark delay of ``lateness_days``."""
    seconds = utc_midnight_seconds(F.date_add("report_date", STREAM_TIME_SHIFT))
    timestamped_df = reports.withColumn("day_start", F.timestamp_seconds(seconds))
    return timestamped_df.withWatermark("day_start", f"{lateness_days} days")


def window_start_date() -> Column:
    """Return the start of a ``window`` over ``day_start`` as a report date."""
    return F.date_sub(date_at_offset("window.start"), STREAM_TIME_SHIFT)


def closed_windows(
    reports: DataFrame,
    days: int = WINDOW_DAYS,
    lateness_days: int = 0,
    measures: Sequence[str] = MEASURES,
    mark_front: bool = False,
) -> DataFrame:
    """Emit each municipality's windows as they close, with daily sums in the ``day_columns``.

    ``date`` is the latest of the window's ``n_days`` reported days, and ``province`` is the minimum
    non-empty province on that day. A late report still counts toward its windows that remain open.
    """

    def to_report_date(day_column: str) -> Column:
        return F.date_from_unix_date(
            (F.col(day_column) - STREAM_TIME_SHIFT).cast("int")
        )

    counts = pivot_measures(
        reports.filter(F.col("report_date").isNotNull())
    ).withColumns(
        {
            "municipality": F.col("municipality").cast("binary"),
            "province": F.nullif("province", F.lit("")).cast("binary"),
            "day": F.unix_date("report_date").cast("bigint") + STREAM_TIME_SHIFT,
        }
    )
    return close_windows(counts, days, measures, lateness_days, mark_front).select(
        F.col("municipality").cast("string"),
        to_report_date("window_day").alias("window_date"),
        "n_days",
        to_report_date("day").alias("date"),
        F.coalesce(F.col("province").cast("string"), F.lit("")).alias("province"),
        *[column for measure in measures for column in day_columns(measure, days)],
    )


def closed_window_statistics(closed: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Compute statistics for ``closed_windows`` output, where each row holds a whole window."""
    moment_sums = closed.selectExpr(
        "municipality",
        "window_date",
        "province",
        "date",
        "n_days",
        *[f"{day_columns(measure, days)[0]} as {measure}" for measure in MEASURES],
        *[
            expr
            for name in MEASURES
            for expr in row_moment_sum_exprs(name, day_columns(name, days))
        ],
    )
    return with_avg_and_stddev(moment_sums, dict.fromkeys(MEASURES, "n_days"))


def start_rolling_report(
    reports: DataFrame,
    output: str,
    progress: str,
    available_now: bool = False,
    lateness_days: int = 0,
    days: int = WINDOW_DAYS,
) -> StreamingQuery:
    """Append every window to a CSV folder exactly once, when it closes."""
    return start_stateful_append(
        closed_windows(reports, days, lateness_days),
        partial(closed_window_statistics, days=days),
        _published_windows_table(reports.sparkSession, output),
        progress,
        available_now,
    )


def read_rolling_report(spark: SparkSession, output: str) -> DataFrame:
    """Return the windows published so far."""
    return fill_null_names(_published_windows_table(spark, output).read())


def _published_windows_table(spark: SparkSession, output: str) -> StoredTable:
    options = VERBATIM_CSV | {"multiLine": True}
    return StoredTable(spark, output, CLOSED_WINDOW_SCHEMA, "csv", options)


def closed_province_weeks(reports: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Aggregate Monday-to-Sunday totals per province, allowing ``lateness_days`` for late data."""
    return (
        with_date_watermark(reports, lateness_days)
        .groupBy(F.window("day_start", "7 days"), "province")
        .agg(*sum_measures(), F.count("*").alias("n_reports"))
        .select(
            "province", window_start_date().alias("week_start"), *MEASURES, "n_reports"
        )
    )


def start_weekly_province_totals(
    reports: DataFrame,
    output: str,
    progress: str,
    available_now: bool = False,
    lateness_days: int = 7,
) -> StreamingQuery:
    """Append every province's final weekly totals to a Parquet table exactly once."""
    weekly_totals = closed_province_weeks(reports, lateness_days)
    return start_parquet_append(weekly_totals, output, progress, available_now)


def read_weekly_province_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return the weekly totals published so far."""
    return spark.read.schema(WEEKLY_TOTALS_SCHEMA).parquet(output)
