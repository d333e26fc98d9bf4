"""Sliding windows over daily time series.

A window is identified by ``window_date``, the last date it covers, and exists only if it contains
a reported day. N consecutive days therefore produce N + 6 seven-day windows, and missing days are
not treated as zero.

Rows are not replicated into every window that contains them. Instead, a reported day gets one
padding row for each following unreported date on which a window ends. All of a window's days are
then within its last seven rows, which requires one shuffle by series key and no more intermediate
rows than output rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from casetide.definitions import MEASURES, WINDOW_DAYS
from casetide.functions.dates import (
    SECONDS_PER_DAY,
    event_seconds,
    event_time,
    utc_midnight_seconds,
)
from casetide.functions.moments import (
    sorted_array_median,
    moment_terms,
    with_avg_and_stddev,
)
from casetide.operators.daily import (
    aggregate_daily_cases,
    aggregate_daily_counts_with_province,
)
from casetide.partitioning import repartition_by_row_count


def date_ordered_window(*keys: str) -> WindowSpec:
    """Return a window spec partitioned by ``keys`` and ordered by report date."""
    return Window.partitionBy(*keys).orderBy("report_date")


def date_range_window(
    start: int, end: int, *keys: str, dated_by: str = "report_date"
) -> WindowSpec:
    """Return a range frame from ``start`` through ``end`` days after the current row's date."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(dated_by))
        .rangeBetween(start, end)
    )


def trailing_days_window(key: str, days: int) -> WindowSpec:
    """Return a range frame over the last ``days`` calendar days, including the current date."""
    return date_range_window(1 - days, 0, key)


def build_window_rows(
    daily: DataFrame, keys: Sequence[str], days: int = WINDOW_DAYS
) -> DataFrame:
    """Return one row per window, with ``window_date`` and its latest reported day's columns."""
    if days < 1:
        raise ValueError(f"a window lasts at least one day, not {days}")
    gap = F.datediff(
        F.lead("report_date").over(date_ordered_window(*keys)), "report_date"
    )
    return (
        daily.withColumn("_windows", F.least(gap, F.lit(days)))
        .withColumn("_ahead", F.explode(F.sequence(F.lit(0), F.col("_windows") - 1)))
        .withColumn("window_date", F.date_add("report_date", "_ahead"))
        .drop("_windows", "_ahead")
    )


def window_frame(keys: Sequence[str], days: int = WINDOW_DAYS) -> WindowSpec:
    """Return the frame over ``build_window_rows`` where ``once`` yields exactly a window's days."""
    return Window.partitionBy(*keys).orderBy("window_date").rowsBetween(1 - days, 0)


def once(column: str) -> str:
    """Return a SQL expression that nulls ``column`` on padding rows from ``build_window_rows``."""
    return f"if(window_date = report_date, {column}, null)"


def with_running_sums(
    daily: DataFrame, keys: Sequence[str], terms: Mapping[str, str]
) -> DataFrame:
    """Add a running sum of each named SQL expression per series, in date order."""
    window_sql = (
        f"partition by {', '.join(keys)} order by report_date rows unbounded preceding"
    )
    return daily.withColumns(
        {
            name: F.expr(f"sum({term}) over ({window_sql})")
            for name, term in terms.items()
        }
    )


def with_window_sums(
    daily: DataFrame,
    keys: Sequence[str],
    terms: Mapping[str, str],
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Build the window rows and add the sum of each named SQL expression over each window.

    Each sum is the running sum minus its value ``days`` rows earlier, so the cost does not depend
    on the window length.
    """
    windows = build_window_rows(
        with_running_sums(repartition_by_row_count(daily, keys), keys, terms),
        keys,
        days,
    )
    return windows.withColumns(
        {name: running_sum_delta(name, keys, days) for name in terms}
    )


def running_sum_delta(running_sum: str, keys: Sequence[str], days: int) -> Column:
    """Return the change in a running sum over the last ``days`` days.

    The input must come from ``build_window_rows`` with a window length of at least ``days``.
    """
    window_sql = f"partition by {', '.join(keys)} order by window_date"
    return F.expr(
        f"{running_sum} - coalesce(lag({running_sum}, {days}) over ({window_sql}), 0)"
    )


def window_sums(
    daily: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Sum each measure per series and window."""
    totals = with_window_sums(daily, keys, {name: name for name in measures}, days)
    return totals.select(*keys, "window_date", *measures)


def window_statistics(
    daily: DataFrame,
    keys: Sequence[str] = ("municipality",),
    measures: Sequence[str] = MEASURES,
    days: int = WINDOW_DAYS,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Compute each measure's truncated mean and standard deviation per series and window.

    ``n_days`` is the number of reported days in the window. ``date``, the raw measures and any
    other columns of ``daily`` come from the latest reported day, except for the columns in
    ``totals``, which are summed over the window.
    """
    passthrough_columns = [
        name for name in daily.columns if name not in (*keys, "report_date", *measures)
    ]
    terms = {"n_days": "1", **moment_terms(measures), **{name: name for name in totals}}
    sums = with_window_sums(daily, keys, terms, days)
    return with_avg_and_stddev(sums, dict.fromkeys(measures, "n_days")).select(
        *keys,
        "window_date",
        "n_days",
        F.col("report_date").alias("date"),
        *passthrough_columns,
        *[
            f"{measure}{suffix}"
            for measure in measures
            for suffix in ("", "_avg", "_stddev")
        ],
    )


def compute_window_statistics(
    reports: DataFrame, days: int = WINDOW_DAYS, slide_days: int = 1
) -> DataFrame:
    """Compute window statistics per municipality from reports, including the province.

    A window starts every ``slide_days`` days, aligned to the epoch as in ``event_window``.
    """
    if slide_days < 1:
        raise ValueError(f"windows start at least one day apart, not {slide_days}")
    statistics = window_statistics(
        aggregate_daily_counts_with_province(reports), days=days
    )
    if slide_days > 1:
        statistics = statistics.filter(
            (F.unix_date("window_date") - days) % slide_days == 0
        )
    return statistics


def rolling_median(reports: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Compute the median and median absolute deviation of daily cases per municipality and window.

    Unlike the mean and standard deviation, these are robust to backlogs and data entry errors.
    """
    keys = ["municipality"]
    values = F.collect_list(F.expr(once("cases"))).over(window_frame(keys, days))
    abs_deviations = F.transform(
        "values", lambda value: F.abs(value - F.col("cases_median"))
    )
    return (
        build_window_rows(aggregate_daily_cases(reports), keys, days)
        .withColumn("values", F.sort_array(values))
        .withColumn("cases_median", sorted_array_median("values"))
        .withColumn("distances", F.sort_array(abs_deviations))
        .select(
            *keys,
            "window_date",
            F.size("values").cast("bigint").alias("n_days"),
            "cases_median",
            sorted_array_median("distances").alias("cases_mad"),
        )
    )


def with_event_time(reports: DataFrame) -> DataFrame:
    """Add ``event_time``, the timestamp at which the report date starts."""
    return reports.withColumn("event_time", event_time("report_date"))


def event_window(days: int = WINDOW_DAYS, slide_days: int = 1) -> Column:
    """Return half-open ``event_time`` windows that start at UTC midnight every ``slide_days`` days.

    A report date starts shortly before UTC midnight, so a window's ``window_date`` is the UTC date
    of its end.
    """
    return F.window("event_time", f"{days} days", f"{slide_days} days")


def window_timestamps(reports: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Return each window's bounds, result time and first and last event times in epoch millis."""
    keys = ["municipality"]
    frame = window_frame(keys, days)
    daily = reports.groupBy(*keys, "report_date").agg(F.count("*").alias("n_reports"))
    end_ms = utc_midnight_seconds("window_date") * 1_000
    first_day = F.min(F.expr(once("report_date"))).over(frame)
    return build_window_rows(daily, keys, days).select(
        *keys,
        "window_date",
        (end_ms - days * SECONDS_PER_DAY * 1_000).alias("window_start_ms"),
        end_ms.alias("window_end_ms"),
        (end_ms - 1).alias("result_time_ms"),
        (event_seconds(first_day) * 1_000).alias("first_event_ms"),
        (event_seconds("report_date") * 1_000).alias("last_event_ms"),
        F.sum(F.expr(once("n_reports"))).over(frame).alias("n_reports"),
    )
