import random
from math import isqrt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casetide.functions.dates import date_at_offset
from casetide.functions.moments import (
    LARGE_VALUE_THRESHOLD,
    moment_sums,
    with_avg_and_stddev,
)
from casetide.operators.daily import aggregate_daily_cases
from casetide.operators.windows import (
    event_window,
    compute_window_statistics,
    trailing_days_window,
    window_statistics,
    window_timestamps,
    with_event_time,
)
from casetide.sources.tables import case_reports
from tests.rows import july, get_physical_plan, report, make_reports_df, collect_sorted

CASE_STATS_COLUMNS = (
    "window_date",
    "n_days",
    "date",
    "cases",
    "cases_avg",
    "cases_stddev",
)


def exact_mean_and_stddev(values):
    n, total = len(values), sum(values)
    mean = abs(total) // n * (1 if total > 0 else -1)
    return mean, isqrt(n * sum(value * value for value in values) - total * total) // n


def brute_force_windows(series, days):
    for end in range(min(series), max(series) + days):
        window_days = [day for day in sorted(series) if end - days < day <= end]
        if window_days:
            moments = exact_mean_and_stddev([series[day] for day in window_days])
            yield july(end), len(window_days), july(window_days[-1]), series[
                window_days[-1]
            ], *moments


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(
        st.dictionaries(
            st.integers(1, 40),
            st.integers(-30, 30) | st.integers(-(10**15), 10**15),
            min_size=1,
        ),
        min_size=1,
        max_size=8,
    ),
    st.sampled_from([1, 2, 7, 28]),
)
def test_window_statistics_match_brute_force(spark, all_series, days):
    rows = [
        (key, july(day), n)
        for key, series in enumerate(all_series)
        for day, n in series.items()
    ]
    daily_df = spark.createDataFrame(rows, "key int, report_date date, cases bigint")
    assert collect_sorted(window_statistics(daily_df, ["key"], ["cases"], days)) == [
        (key, *window)
        for key, series in enumerate(all_series)
        for window in brute_force_windows(series, days)
    ]


def test_moments_are_exact_at_and_near_integer_stddev(spark):
    rng = random.Random(3)
    magnitudes = [
        4,
        LARGE_VALUE_THRESHOLD // 5,
        LARGE_VALUE_THRESHOLD // 5 + 1,
        2**31,
        10**12,
        2 * 10**14,
    ]
    magnitudes += [rng.randrange(10**14) for _ in range(200)]
    samples = [[-1, -2], [LARGE_VALUE_THRESHOLD - 1, 1 - LARGE_VALUE_THRESHOLD] * 1024]
    for magnitude in magnitudes:
        samples += [
            [0, 0, 5 * magnitude, 0, 0],
            [0, 1, 5 * magnitude, 0, 0],
            [magnitude] * 7,
            [-magnitude, magnitude - 1],
        ]
    rows = [
        (group_id, value)
        for group_id, values in enumerate(samples)
        for value in (None, *values)
    ]
    grouped = spark.createDataFrame(rows, "at int, x bigint").groupBy("at")
    sums_df = grouped.agg(F.count("x").alias("n"), *moment_sums(["x"]))
    assert collect_sorted(
        with_avg_and_stddev(sums_df, {"x": "n"}), "at", "x_avg", "x_stddev"
    ) == [
        (group_id, *exact_mean_and_stddev(values))
        for group_id, values in enumerate(samples)
    ]


def test_windows_extend_six_days_past_last_report(spark):
    stats_df = compute_window_statistics(
        make_reports_df(spark, [report(day, 1) for day in range(1, 11)])
    )
    assert [n for _, n in collect_sorted(stats_df, "window_date", "n_days")] == [
        *range(1, 7),
        *[7] * 4,
        *range(6, 0, -1),
    ]


def test_days_without_cases_count_as_zero_and_missing_days_are_excluded(spark):
    rows = [report(1, 9), report(2, None), report(4, 1, label="Overleden")]
    windows = collect_sorted(
        compute_window_statistics(make_reports_df(spark, rows)), *CASE_STATS_COLUMNS
    )
    assert windows[2:4] == [
        (july(3), 2, july(2), 0, 4, 4),
        (july(4), 3, july(4), 0, 3, 4),
    ]


def test_statistics_are_invariant_to_split_counts_and_row_order(
    spark, odd_tables, many_partitions
):
    reports_df = case_reports(spark, odd_tables)
    half_count = F.expr("int(number div 2)")
    split_df = reports_df.withColumn(
        "number", F.explode(F.array(half_count, F.col("number") - half_count))
    )
    assert collect_sorted(
        compute_window_statistics(split_df.repartition(5))
    ) == collect_sorted(compute_window_statistics(reports_df))


def test_windows_ending_on_report_date_match_range_frame(spark, odd_tables):
    reports_df = case_reports(spark, odd_tables)
    n_days = F.count("*").over(trailing_days_window("municipality", 7))
    result_df = compute_window_statistics(reports_df).filter("window_date = date")
    assert collect_sorted(
        result_df, "municipality", "date", "n_days"
    ) == collect_sorted(
        aggregate_daily_cases(reports_df).select("municipality", "report_date", n_days)
    )


def test_timestamps_match_spark_event_time_windows(spark, odd_tables):
    reports_df = case_reports(spark, odd_tables)
    counts_df = (
        with_event_time(reports_df).groupBy("municipality", event_window()).count()
    )
    window_bounds_ms = [
        F.unix_millis(col_name) for col_name in ("window.start", "window.end")
    ]
    expected_df = counts_df.select(
        "municipality",
        *window_bounds_ms,
        F.unix_millis(F.window_time("window")),
        "count",
    )
    columns = (
        "municipality",
        "window_start_ms",
        "window_end_ms",
        "result_time_ms",
        "n_reports",
    )
    assert collect_sorted(window_timestamps(reports_df), *columns) == collect_sorted(
        expected_df
    )


@pytest.mark.parametrize("days, period", [(7, 7), (14, 3)])
def test_custom_length_and_period_match_spark_windows(spark, odd_tables, days, period):
    reports_df = case_reports(spark, odd_tables)
    timestamped_df = with_event_time(aggregate_daily_cases(reports_df))
    expected_df = timestamped_df.groupBy(
        "municipality", event_window(days, period)
    ).agg(date_at_offset("window.end"), F.expr("sum(cases) div count(*)"))
    result_df = compute_window_statistics(reports_df, days, period)
    columns = ("municipality", "window_date", "cases_avg")
    assert collect_sorted(result_df, *columns) == collect_sorted(
        expected_df.drop("window")
    )


def test_reports_are_partially_aggregated_before_first_of_two_shuffles(
    spark, sample_tables
):
    stages = get_physical_plan(
        compute_window_statistics(case_reports(spark, sample_tables))
    ).split("Exchange")
    assert len(stages) == 3
    assert "HashAggregate" in stages[-1] and "Sort" not in stages[-1]
    assert "received_at" not in stages[-1]


@pytest.mark.parametrize("days, period", [(0, 1), (7, 0)])
def test_rejects_zero_window_length_or_period(spark, days, period):
    with pytest.raises(ValueError, match="at least one day"):
        compute_window_statistics(make_reports_df(spark, []), days, period)
