"""Tests for data repairs, alerts and spatial analysis on small, hand-checkable synthetic data."""

from datetime import datetime

import numpy as np
import pytest

from casetide.operators import geography, repairs, timeliness
from casetide.operators.resends import diff_resent_files
from casetide.operators.trends import band_breaches, sustained_rises
from casetide.plans.timeliness import nowcast_backtest
from tests.odd_tables import HEADER
from tests.rows import july, report, make_reports_df, table, collect_sorted


def make_daily_reports(municipality, counts):
    return [report(day, cases, municipality) for day, cases in enumerate(counts, 1)]


def test_negative_count_is_deducted_from_most_recent_days(spark):
    repaired_df = repairs.absorb_negative_counts(
        make_reports_df(spark, make_daily_reports("A", [5, 3, -4, 2]))
    )
    assert [
        count
        for _, count in collect_sorted(repaired_df, "report_date", "repaired_count")
    ] == [4, 0, 0, 2]


def test_backlog_is_redistributed_over_reporting_gap_of_any_length(spark):
    reports_df = make_reports_df(
        spark, [report(1, 9), report(4, 8), report(7, -2), report(68, 124)]
    )
    expected_counts = [(1, 9), (2, 2), (3, 3), (4, 3), (7, -2)]
    expected_counts += [(day, 2 + (day > 66)) for day in range(8, 69)]
    assert sum(cases for _, cases in expected_counts) == 9 + 8 - 2 + 124
    assert collect_sorted(
        repairs.redistribute_backlogs(reports_df), "calendar_date", "cases"
    ) == [(july(day), cases) for day, cases in expected_counts]


def test_cleaning_merges_only_unambiguous_spellings_and_deduplicates(spark):
    canonical_names = ["Utrecht", "Bergen", "Borgen"]
    municipality_rows = [
        (code, name, "P", 1, None) for code, name in enumerate(canonical_names)
    ]
    reported_names = ["Utrecht", "Utrecht", "utregt ", "Birgen", None]
    cleaned_df = repairs.compute_cleaned_statistics(
        make_reports_df(spark, [report(1, 5, name) for name in reported_names]),
        table(spark, "municipalities", municipality_rows),
    )
    assert collect_sorted(
        cleaned_df.where("window_date = date"), "municipality", "cases"
    ) == [
        ("", 5),
        ("Birgen", 5),
        ("Utrecht", 10),
    ]


def test_gradual_rise_and_single_spike_trigger_different_alerts(spark):
    rows = make_daily_reports("creep", [10] * 7 + [12, 13, 13]) + make_daily_reports(
        "spike", [10] * 7 + [900, 10, 10]
    )
    reports_df = make_reports_df(spark, rows)
    columns = ("municipality", "report_date")
    assert collect_sorted(sustained_rises(reports_df), *columns, "excess") == [
        ("creep", july(10), 5)
    ]
    assert collect_sorted(band_breaches(reports_df), *columns) == [("spike", july(8))]


def make_adjacency_chain_tables(spark, week_patterns):
    """Build the report, municipality and border tables for a chain of adjacent municipalities.

    Each week is a string with one character per municipality, where ``#`` marks a hotspot.
    """
    codes = range(len(week_patterns[0]))
    rows = [
        report(6 + 7 * week, 10 * (marker == "#"), code=code)
        for week, pattern in enumerate(week_patterns)
        for code, marker in enumerate(pattern)
    ]
    return (
        make_reports_df(spark, rows),
        table(
            spark, "municipalities", [(code, "A", "P", 1_000, None) for code in codes]
        ),
        table(spark, "municipality_borders", [(code - 1, code) for code in codes[1:]]),
    )


def test_clustered_and_dispersed_patterns_have_opposite_autocorrelation(spark):
    result_df = geography.compute_spatial_autocorrelation(
        *make_adjacency_chain_tables(spark, ["##..", "#.#.", "####"])
    )
    assert [
        value for _, value in collect_sorted(result_df, "week_start", "morans_i")
    ] == pytest.approx([1 / 3, -1, None])


def test_autocorrelation_is_null_for_zero_variance_and_accurate_for_low_variance(
    spark, many_partitions
):
    _, municipalities_df, borders_df = make_adjacency_chain_tables(spark, ["." * 240])
    low_variance_counts = 10**7 + (np.arange(240) // 8 % 2)
    weekly_counts = [[7 * week + 3] * 240 for week in range(8)] + [
        low_variance_counts.tolist()
    ]
    rows = [
        report(6 + 7 * week, cases, code=code)
        for week, counts in enumerate(weekly_counts)
        for code, cases in enumerate(counts)
    ]
    result_df = geography.compute_spatial_autocorrelation(
        make_reports_df(spark, rows), municipalities_df, borders_df
    )
    *constant_weeks, last_week = [
        row[1:]
        for row in collect_sorted(result_df, "week_start", "morans_i", "z_score")
    ]
    centred = low_variance_counts - low_variance_counts.mean()
    assert constant_weeks == [(None, None)] * 8
    assert last_week[0] == pytest.approx(
        np.mean(centred[1:] * centred[:-1]) / centred.var()
    )


def test_outbreak_is_tracked_through_merge_and_ends_after_week_without_hotspot(spark):
    week_patterns = ["#.#...#", "###....", "..##..#"]
    tracks_df = geography.track_outbreaks(
        geography.find_hotspot_clusters(
            *make_adjacency_chain_tables(spark, week_patterns)
        )
    )
    assert collect_sorted(tracks_df) == [
        (july(6), 0, july(6), 2, 2, 20),
        (july(6), 0, july(13), 1, 3, 30),
        (july(6), 0, july(20), 1, 2, 20),
        (july(6), 6, july(6), 1, 1, 10),
        (july(20), 6, july(20), 1, 1, 10),
    ]


def test_resent_file_totals_are_diffed_against_previous_version(spark):
    def make_csv(*counts):
        return "\n".join(
            [HEADER, *[f"2020-07-01,{name},P,Totaal,{n}," for name, n in counts]]
        )

    sent_at = datetime(2020, 7, 2)
    feed_file_rows = [
        (1, "a.csv", sent_at, make_csv(("Oldest", 1))),
        (2, "a.csv", sent_at, make_csv(("Same", 3), ("Changed", 1), ("Dropped", 0))),
        (
            3,
            "a.csv",
            sent_at,
            make_csv(("Added", 4), ("Same", 1), ("Changed", 2), ("Same", 2)),
        ),
        (4, "once.csv", sent_at, make_csv(("Other", 1))),
    ]
    changes_df = diff_resent_files(table(spark, "feed_files", feed_file_rows))
    assert collect_sorted(changes_df, "municipality", "old_total", "new_total") == [
        ("Added", None, 4),
        ("Changed", 1, 2),
        ("Dropped", 0, None),
    ]


@pytest.mark.parametrize("day, cases", [(1, []), (2, [(5,)]), (8, [(5,)]), (9, [(3,)])])
def test_history_returns_point_in_time_counts(spark, day, cases):
    rows = [
        report(1, 5, received=2),
        report(1, 0, received=4),
        report(1, -2, received=9),
    ]
    history_df = timeliness.daily_count_history(make_reports_df(spark, rows))
    assert (
        collect_sorted(timeliness.daily_counts_as_of(history_df, july(day)), "cases")
        == cases
    )


def test_nowcast_has_lower_absolute_error_than_raw_counts(spark, sample_tables):
    backtest_pdf = nowcast_backtest(spark, sample_tables).toPandas().dropna()
    abs_errors = (
        backtest_pdf[["nowcast", "known_cases"]]
        .sub(backtest_pdf.final_cases, axis=0)
        .abs()
        .sum()
    )
    assert abs_errors.nowcast < abs_errors.known_cases
