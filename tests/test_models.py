"""Test the models against reference implementations and on held-out data."""

from datetime import date, timedelta
from functools import cache
from math import log1p

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from casetide.models.admissions import fit_admissions_regression
from casetide.models.curves import cluster_epidemic_curves, build_epidemic_curves
from casetide.models.forecast import forecast_cases
from casetide.models.surge import predict_surges
from casetide.plans import models, sql
from casetide.sources.tables import case_reports
from tests.compare import connect_duckdb
from tests.rows import july, report, make_reports_df, collect_sorted

DELAY_WEIGHTS = {
    timedelta(days): weight / 16 for days, weight in enumerate((1, 2, 3, 4, 3, 2, 1), 2)
}


def load_series(tables_dir, statement):
    series = {}
    for name, day, cases in sorted(
        connect_duckdb(tables_dir).sql(statement).fetchall()
    ):
        series.setdefault(name, {})[day] = cases
    return series


def load_daily_series(tables_dir):
    statement = (
        f"WITH {sql.DAILY_CTES} SELECT municipality, report_date, cases FROM daily"
    )
    return load_series(tables_dir, statement)


def load_weekly_series(tables_dir):
    statement = (
        f"WITH {sql.WEEKLY_CTES} SELECT municipality, week_start, cases FROM weekly"
    )
    return load_series(tables_dir, statement)


def assert_rows_close(result, expected, exact_columns):
    assert [row[:exact_columns] for row in result] == [
        row[:exact_columns] for row in expected
    ]
    numeric_values = (
        [row[exact_columns:] for row in rows] for rows in (result, expected)
    )
    np.testing.assert_allclose(*numeric_values, rtol=1e-9, atol=1e-6)


def test_smoothing_matches_day_by_day_reference(spark, tables_dir):
    expected = []
    for name, cases in load_daily_series(tables_dir).items():
        first_date = min(cases)
        level, trend = cases[first_date], 0.0
        expected.append((name, first_date, level, level, trend))
        for day in (
            first_date + timedelta(n + 1) for n in range((max(cases) - first_date).days)
        ):
            previous_level, level = level, level + trend
            if day in cases:
                level = 0.3 * cases[day] + 0.7 * level
                trend = 0.1 * (level - previous_level) + 0.9 * trend
                expected.append((name, day, cases[day], level, trend))
    assert_rows_close(
        collect_sorted(models.smoothed_level_trend(spark, tables_dir)), expected, 3
    )


def test_back_projection_matches_reference(spark, odd_tables):
    expected = []
    for name, cases in load_daily_series(odd_tables).items():
        infections = {day - delay: 1.0 for day in cases for delay in DELAY_WEIGHTS}
        for _ in range(10):
            fitted = {
                t: sum(p * infections[t - d] for d, p in DELAY_WEIGHTS.items())
                for t in cases
            }
            ratios = {
                t: max(cases[t], 0) / fitted[t] if fitted[t] else 0 for t in cases
            }
            for day in infections:
                observed = [
                    (p, ratios[day + d])
                    for d, p in DELAY_WEIGHTS.items()
                    if day + d in cases
                ]
                infections[day] *= sum(p * ratio for p, ratio in observed) / sum(
                    p for p, _ in observed
                )
        expected += [(name, *estimate) for estimate in sorted(infections.items())]
    assert_rows_close(
        collect_sorted(models.infection_back_projection(spark, odd_tables)), expected, 2
    )


def segment_cost(values):
    mean = sum(values) / len(values)
    return 1 + sum((value - mean) ** 2 for value in values)


@cache
def least_cost(values):
    split_points = range(1, len(values) + 1)
    return min(
        (
            segment_cost(values[:split]) + least_cost(values[split:])
            for split in split_points
        ),
        default=0,
    )


def test_wave_segments_cover_all_weeks_at_minimum_cost(spark, tables_dir):
    segments = collect_sorted(models.wave_segments(spark, tables_dir))
    for name, cases in load_weekly_series(tables_dir).items():
        weeks = list(cases)
        values = tuple(log1p(max(count, 0)) for count in cases.values())
        start, cost = 0, 0
        for segment_no, row in enumerate(
            (row for row in segments if row[0] == name), 1
        ):
            end = start + row[4]
            assert row[1:4] == (segment_no, weeks[start], weeks[end - 1])
            assert row[5] == pytest.approx(np.mean(values[start:end]))
            start, cost = end, cost + segment_cost(values[start:end])
        assert start == len(weeks)
        assert cost == pytest.approx(least_cost(values))


def test_regression_recovers_exact_coefficients_and_is_null_when_collinear(spark):
    def make_weekly_reports(province, cases, admissions):
        return [
            report(7 * week, number, label=label, province=province)
            for label, numbers in (("Totaal", cases), ("Ziekenhuisopname", admissions))
            for week, number in enumerate(numbers)
        ]

    counts = [10**8 + week * week % 17 for week in range(21)]
    rows = (
        make_weekly_reports(
            "exact",
            counts,
            [0] + [3 + 2 * curr - prev for prev, curr in zip(counts, counts[1:])],
        )
        + make_weekly_reports("flat", counts, [4] * 21)
        + make_weekly_reports("in line", range(10**9, 10**9 + 63, 3), counts)
        + make_weekly_reports("short", counts[:20], counts[:20])
    )
    assert collect_sorted(fit_admissions_regression(make_reports_df(spark, rows))) == [
        ("exact", 20, 3.0, 2.0, -1.0, 1.0),
        ("flat", 20, 4.0, 0.0, 0.0, None),
        ("in line", 20, None, None, None, None),
    ]


def perturb_future_reports(reports_df, cutoff_date):
    """Overwrite counts after ``cutoff_date`` and drop those rows for some municipalities."""
    is_future = F.col("report_date") > cutoff_date
    perturbed_df = reports_df.withColumn(
        "number", F.when(is_future, 77).otherwise(F.col("number"))
    )
    return perturbed_df.where(~is_future | (F.col("municipality") < "R"))


def test_forecast_beats_weekly_mean_baseline_without_data_leakage(spark, sample_tables):
    forecast_df = models.case_forecast(spark, sample_tables)
    log_pdf = np.log1p(
        forecast_df.toPandas()[["predicted", "baseline", "actual"]]
        .dropna()
        .clip(lower=0)
    )
    assert len(log_pdf) >= 500
    assert (log_pdf.predicted - log_pdf.actual).abs().mean() < (
        log_pdf.baseline - log_pdf.actual
    ).abs().mean()

    cutoff_date = date(2020, 9, 27)
    reports_df = perturb_future_reports(case_reports(spark, sample_tables), cutoff_date)
    perturbed_df = forecast_cases(reports_df, cutoff_date)
    assert_rows_close(
        collect_sorted(perturbed_df.drop("actual")),
        collect_sorted(forecast_df.drop("actual")),
        2,
    )


def test_forecast_covers_municipalities_with_enough_history(spark, odd_tables):
    forecast_start = date(2020, 9, 28)
    expected = []
    for name, cases in load_daily_series(odd_tables).items():
        last_week = [
            count
            for day, count in cases.items()
            if 1 <= (forecast_start - day).days <= 7
        ]
        if last_week and sum(day < forecast_start for day in cases) >= 28:
            baseline = max(sum(last_week) / len(last_week), 0)
            days = [forecast_start + timedelta(offset) for offset in range(7)]
            expected += [(name, day, cases.get(day), baseline) for day in days]
    forecast_df = models.case_forecast(spark, odd_tables)
    rows = collect_sorted(
        forecast_df, "municipality", "forecast_date", "actual", "baseline"
    )
    assert_rows_close(rows, expected, 3)
    assert all(
        0 <= predicted < float("inf")
        for (predicted,) in collect_sorted(forecast_df, "predicted")
    )


@pytest.mark.parametrize("cases", [0, 5])
def test_forecast_of_constant_series_is_constant(spark, cases):
    forecast_df = forecast_cases(
        make_reports_df(spark, [report(day, cases) for day in range(28)]), july(27)
    )
    assert [row.predicted for row in forecast_df.collect()] == pytest.approx(
        [cases] * 7
    )


def test_surge_classifier_meets_auc_threshold_without_data_leakage(
    spark, sample_tables
):
    scored_df = models.surge_classifier(spark, sample_tables)
    scored_pdf = scored_df.toPandas()
    n_positive = scored_pdf.surged.sum()
    n_negative = (~scored_pdf.surged).sum()
    assert min(n_positive, n_negative) >= 200
    auc = (
        scored_pdf.probability.rank()[scored_pdf.surged].mean() - (n_positive + 1) / 2
    ) / n_negative
    assert auc >= 0.7

    week_start = date(2020, 8, 31)
    reports_df = perturb_future_reports(
        case_reports(spark, sample_tables), week_start + timedelta(6)
    )
    is_comparable = (F.col("week_start") == week_start) & (F.col("municipality") < "R")
    original_scores, perturbed_scores = (
        collect_sorted(df.where(is_comparable), "municipality", "probability")
        for df in (scored_df, predict_surges(reports_df, week_start))
    )
    assert_rows_close(perturbed_scores, original_scores, 1)


def test_surge_examples_and_labels_match_reference(spark, odd_tables):
    expected = [
        (name, week, count, next_count >= 20 and next_count >= 1.5 * count)
        for name, cases in load_weekly_series(odd_tables).items()
        for week, count in cases.items()
        if week >= date(2020, 8, 31)
        and (next_count := cases.get(week + timedelta(7))) is not None
    ]
    scored_df = models.surge_classifier(spark, odd_tables)
    assert collect_sorted(scored_df.drop("probability")) == expected
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted(scored_df, "probability")
    )


@pytest.mark.parametrize("weekly", [[1, 1, 1, 1, 1], [1, 30, 1, 30, 1]])
def test_predict_surges_handles_minimal_training_data(spark, weekly):
    reports_df = make_reports_df(
        spark, [report(6 + 7 * week, cases) for week, cases in enumerate(weekly)]
    )
    scores = collect_sorted(predict_surges(reports_df, july(20)), "probability")
    assert len(scores) == 2 and all(0 <= probability <= 1 for (probability,) in scores)


def test_curve_clusters_are_compact_and_centroid_distances_are_correct(
    spark, tables_dir
):
    weekly = pd.DataFrame(load_weekly_series(tables_dir))
    all_weeks = pd.date_range(weekly.index.min(), weekly.index.max(), freq="7D").date
    cumulative = weekly.reindex(all_weeks).fillna(0).clip(lower=0).cumsum().T
    totals = cumulative.iloc[:, -1][lambda total: total >= 100]
    curves = cumulative.loc[totals.index].div(totals, axis=0)

    result = (
        models.curve_clusters(spark, tables_dir).toPandas().set_index("municipality")
    )
    assert result.total_cases.to_dict() == totals.to_dict()
    result = result.loc[curves.index]
    assert set(result.cluster_no) <= set(range(5))
    centroids = curves.groupby(result.cluster_no).mean()
    assigned_distances = np.linalg.norm(
        curves.values - centroids.loc[result.cluster_no].values, axis=1
    )
    np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-9)
    min_distances = np.linalg.norm(
        curves.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert (assigned_distances <= min_distances + 1e-9).mean() >= 0.9
    assert (assigned_distances**2).sum() <= 0.35 * (
        (curves - curves.mean()) ** 2
    ).values.sum()


def test_curve_distance_includes_weeks_without_reports(spark):
    reports_df = make_reports_df(
        spark, [report(6, 100, "early"), report(34, 100, "late"), report(6, 99)]
    )
    clusters_df = cluster_epidemic_curves(reports_df)
    assert collect_sorted(clusters_df, "municipality", "distance") == [
        ("early", 0),
        ("late", 0),
    ]
    curve_a, curve_b = (
        row.curve for row in build_epidemic_curves(reports_df).collect()
    )
    assert np.linalg.norm(np.subtract(curve_a, curve_b)) == pytest.approx(2)
