"""Null, tie and boundary cases for the surveillance tables, with hand-computed expected values."""

from math import sqrt

import pytest

from casetide.operators import areas, geography, incidence, timeliness, trends
from tests.rows import july, report, make_reports_df, table, collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")
ADMITTED, DIED = "Ziekenhuisopname", "Overleden"


def test_weekday_effects_count_null_days_and_factor_requires_positive_mean(spark):
    rows = [report(6, 4), report(6, 4), report(13, None), report(12, 1)]
    rows += [report(6, 3, province=None), report(7, -3, province="")]
    assert collect_sorted(
        areas.compute_weekday_effects(make_reports_df(spark, rows))
    ) == [
        ("", "Totaal", 1, 1, 3, None),
        ("", "Totaal", 2, 1, -3, None),
        ("P", "Totaal", 1, 2, 4, pytest.approx(4 / 3)),
        ("P", "Totaal", 7, 1, 1, pytest.approx(1 / 3)),
    ]


def test_severity_ratio_window_bounds_are_inclusive(spark):
    cases_by_lag = {42: 1, 41: 2, 35: 4, 34: 8, 14: 16, 13: 32, 7: 64, 6: 128}
    rows = [report(50 - lag, number) for lag, number in cases_by_lag.items()]
    rows += [report(22, 999, label=ADMITTED), report(23, 240, label=ADMITTED)]
    rows += [report(50, -3, label=DIED)]
    ratios = collect_sorted(areas.compute_severity_ratios(make_reports_df(spark, rows)))
    assert ratios[0] == ("P", july(8), 0, 0, None, None)
    assert ratios[-1] == (
        "P",
        july(50),
        240,
        -3,
        240 / (8 + 16 + 32 + 64),
        -3 / (2 + 4 + 8 + 16),
    )


def test_reproduction_number_starts_on_day_14_and_is_null_without_infection_pressure(
    spark,
):
    rows = [report(day, 5, "steady") for day in range(1, 15)]
    rows += [report(1, None, "new"), report(13, -9, "new"), report(14, 4, "new")]
    rows += [report(1, 16, "echo"), report(14, 3, "echo")]
    assert collect_sorted(trends.reproduction_number(make_reports_df(spark, rows))) == [
        ("echo", july(14), 3, 1, 3),
        ("new", july(14), 4, 0, None),
        ("steady", july(14), 35, 35, 1),
    ]


def test_lag_correlation_requires_30_pairs_and_is_null_for_constant_series(spark):
    days = range(1, 32)
    rows = [report(day, 7 * (day == 5)) for day in days]
    rows += [report(6, 2, label=ADMITTED), report(9, 2, label=ADMITTED)]
    rows += [report(day, day, "flat") for day in days[:30]]
    rows += [report(day, 3, "flat", ADMITTED) for day in days[:30]]
    assert collect_sorted(
        trends.admission_lag_correlation(make_reports_df(spark, rows))
    ) == [
        ("A", 0, 31, pytest.approx(-2 / sqrt(30 * 58))),
        ("A", 1, 30, pytest.approx(28 / sqrt(29 * 56))),
        ("flat", 0, 30, None),
    ]


def test_wave_peaks_average_across_wave_boundary_and_break_ties_by_earliest_date(spark):
    rows = [report(0, 9), report(1, 2), report(2, 4), report(3, None)]
    rows += [report(1, -2, None), report(2, -1, None)]
    peaks_df = trends.wave_peaks(make_reports_df(spark, rows))
    assert collect_sorted(
        peaks_df, "municipality", "wave", "n_days", "cases", "peak_date", "peak_avg"
    ) == [
        ("", 2, 2, -3, july(2), -1),
        ("A", 1, 1, 9, july(0), 9),
        ("A", 2, 3, 6, july(1), 5),
    ]


def make_register_df(spark, populations):
    entries = [
        (code, "A", "P", population, None) for code, population in populations.items()
    ]
    return table(spark, "municipalities", entries)


def test_outbreak_episode_starts_at_threshold_and_ends_on_first_day_below_it(spark):
    rows = [report(day, 5) for day in (1, 8, 16)] + [
        report(1, 5, code=code) for code in (2, 3, 4)
    ]
    register_df = make_register_df(spark, {1: 2_000, 2: 2_001, 3: 0})
    assert collect_sorted(
        incidence.outbreak_episodes(make_reports_df(spark, rows), register_df)
    ) == [
        (1, july(1), july(14), 14, july(1), 5),
        (1, july(16), july(22), 7, july(16), 5),
    ]


def test_buffer_zone_spans_three_hops_via_unregistered_codes_and_breaks_ties_by_lowest_code(
    spark,
):
    hotspots = (1, 3, 9)
    borders = [(2, 1), (1, 2), (2, 2), (2, 3), (3, 4), (5, 4), (5, 6), (6, 7)]
    zones_df = geography.find_hotspot_buffer_zones(
        make_reports_df(spark, [report(12, 5, code=code) for code in hotspots]),
        make_register_df(spark, dict.fromkeys(hotspots, 2_000)),
        table(spark, "municipality_borders", borders),
    )
    expected = [
        (1, 0, 1),
        (2, 1, 1),
        (3, 0, 3),
        (4, 1, 3),
        (5, 2, 3),
        (6, 3, 3),
        (9, 0, 9),
    ]
    assert collect_sorted(zones_df) == [(july(6), *row) for row in expected]


def test_lateness_is_measured_against_earlier_arrival_days_only(spark):
    rows = [report(10, 1), report(1, 1, received=10)]
    rows += [report(day, None, received=11) for day in (10, 9, 3)]
    assert collect_sorted(
        timeliness.lateness_loss(make_reports_df(spark, rows), [0, 1, 7])
    ) == [
        (0, "Totaal", 5, 1, 1, 8),
        (1, "Totaal", 5, 1, 0, 6),
        (7, "Totaal", 5, 0, 0, 0),
    ]
