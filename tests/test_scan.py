"""Tests for the space-time scan on a synthetic municipality chain and against brute force."""

from datetime import timedelta
from math import log

import numpy as np
import pytest

from casetide.models.scan import MEDIAN_SQUARED_RESIDUAL, scan_space_time_clusters
from casetide.operators.graph import Adjacency
from casetide.plans import geography, sql
from tests.compare import connect_duckdb
from tests.rows import july, report, make_reports_df, table, collect_sorted

CODES = range(40)
CLUSTER_COLUMNS = ("centre_code", "start_date", "end_date", "municipality_code")


def scan(spark, risk_fn):
    rng = np.random.default_rng(8)
    population = {code: 10_000 * (1 + code % 4) for code in CODES}
    rows = [
        report(
            day,
            int(rng.poisson(risk_fn(code, day) * population[code] * day / 2e4)),
            code=code,
        )
        for code in CODES
        for day in range(1, 61)
    ]
    rows += [
        report(5, 9_000, code=None),
        report(5, 9_000, code=40),
        report(5, None, code=3),
    ]
    municipality_rows = [
        (code, "A", "P", population.get(code, 0), None) for code in range(41)
    ]
    return scan_space_time_clusters(
        make_reports_df(spark, rows),
        table(spark, "municipalities", municipality_rows),
        table(
            spark,
            "municipality_borders",
            [(code, code + 1) for code in CODES] + [(3, 3)],
        ),
    )


def test_population_differences_and_national_trend_produce_no_clusters(spark):
    assert scan(spark, lambda code, day: 1).isEmpty()


def test_detects_injected_outbreaks_with_members_and_dates(spark):
    def relative_risk(code, day):
        return (
            2.5
            if (code in (9, 10, 11) and 20 <= day <= 29) or (code, day) == (31, 50)
            else 1
        )

    clusters_df = scan(spark, relative_risk)
    assert collect_sorted(clusters_df, *CLUSTER_COLUMNS) == [
        *[(10, july(20), july(29), code) for code in (9, 10, 11)],
        (31, july(50), july(50), 31),
    ]


def test_neighbour_join_receives_one_row_per_series_even_for_salted_hubs(
    spark, monkeypatch
):
    input_row_counts = []

    class AllHubsAdjacency(Adjacency):
        def __init__(self, borders):
            super().__init__(borders, min_hub_degree=1)

        def step(self, df, *args, **kwargs):
            input_row_counts.append(df.count())
            return super().step(df, *args, **kwargs)

    monkeypatch.setattr("casetide.models.scan.border_graph", AllHubsAdjacency)
    clusters_df = scan(
        spark, lambda code, day: 2.5 if code in (9, 10, 11) and 20 <= day <= 29 else 1
    )
    assert collect_sorted(clusters_df, *CLUSTER_COLUMNS) == [
        (10, july(20), july(29), code) for code in (9, 10, 11)
    ]
    assert max(input_row_counts) == len(CODES)


def scan_uniform_municipalities(spark, cases_fn):
    """Return cluster members for a chain of 60 equally populated municipalities over 70 days."""
    codes = range(60)
    rows = [
        report(day, cases_fn(code, day), code=code)
        for code in codes
        for day in range(1, 71)
    ]
    clusters_df = scan_space_time_clusters(
        make_reports_df(spark, rows),
        table(
            spark, "municipalities", [(code, "A", "P", 10_000, None) for code in codes]
        ),
        table(spark, "municipality_borders", [(code, code + 1) for code in codes]),
    )
    return collect_sorted(
        clusters_df, "origin_code", *CLUSTER_COLUMNS[1:], "n_days", "cluster_cases"
    )


def test_large_outbreak_is_neither_split_nor_merged_with_nearby_outbreak(
    spark, many_partitions
):
    def case_count(code, day):
        return (
            50
            if (20 <= code <= 28 and 11 <= day <= 55) or (code == 31 and day >= 50)
            else 10
        )

    assert scan_uniform_municipalities(spark, case_count) == [
        *[(20, july(11), july(55), code, 45, 9 * 45 * 50) for code in range(20, 29)],
        (31, july(50), july(70), 31, 21, 21 * 50),
    ]


def test_moving_outbreak_forms_single_cluster(spark):
    def case_count(code, day):
        return 50 if 10 <= code < 22 and 0 <= day - 2 * code < 20 else 10

    actual = scan_uniform_municipalities(spark, case_count)
    assert [row[:4] for row in actual] == [
        (10, july(20), july(61), code) for code in range(10, 22)
    ]


def load_observed_and_expected(tables_dir):
    daily_counts = connect_duckdb(tables_dir).sql(
        f"""WITH {sql.REGISTERED_CTE}, daily AS (
            SELECT municipality_code AS code, report_date, population, {sql.MEASURE_TOTALS}
            FROM registered GROUP BY ALL
        )
        SELECT code, report_date, greatest(cases, 0) AS seen,
               population * sum(greatest(cases, 0)) OVER day / sum(population) OVER day AS expected
        FROM daily WINDOW day AS (PARTITION BY report_date)"""
    )
    return daily_counts.df(date_as_object=True)


def generate_zones(tables_dir):
    conn = connect_duckdb(tables_dir)
    populated = conn.sql(
        "SELECT municipality_code FROM municipalities WHERE population > 0"
    )
    codes = {code for (code,) in populated.fetchall()}
    borders = conn.sql("FROM municipality_borders").fetchall()
    for centre in codes:
        neighbours = {
            code for pair in borders if centre in pair for code in pair
        } & codes
        yield from [(0, centre, {centre}), (1, centre, {centre, *neighbours})]


def select_best_runs(zone_pdf, min_score):
    """Score each date range of a zone and greedily select the best non-overlapping ones."""
    rows = list(
        zone_pdf.groupby("report_date")[["seen", "expected"]].sum().itertuples()
    )
    runs = []
    for i, (first, _, _) in enumerate(rows):
        total_observed = total_expected = 0
        for last, cases, expected in rows[i:]:
            total_observed = total_observed + cases
            total_expected = total_expected + expected
            if total_observed > total_expected:
                runs.append(
                    (
                        total_observed * log(total_observed / total_expected)
                        - total_observed
                        + total_expected,
                        first,
                        last,
                    )
                )
    selected = []
    for score, first, last in sorted(runs, key=lambda run: (-run[0], run[2] - run[1])):
        if score >= min_score and all(
            last < start or first > end for _, start, end in selected
        ):
            selected.append((score, first, last))
    return selected


def get_cluster_cells(zone_pdf, first, last):
    """Return a run's (code, date) cells for members with a positive log-likelihood ratio.

    The ratio compares the run's relative risk against the expected baseline.
    """
    run_pdf = zone_pdf[zone_pdf.report_date.between(first, last)]
    relative_risk = run_pdf.seen.sum() / run_pdf.expected.sum()
    member_llr = (
        (run_pdf.seen * log(relative_risk) - run_pdf.expected * (relative_risk - 1))
        .groupby(run_pdf.code)
        .sum()
    )
    dates = [first + timedelta(offset) for offset in range((last - first).days + 1)]
    return {(code, day) for code in member_llr.index[member_llr > 0] for day in dates}


def test_scan_matches_brute_force_cylinder_search_and_merge(spark, odd_tables):
    daily_pdf = load_observed_and_expected(odd_tables)
    zones = list(generate_zones(odd_tables))
    squared_residuals = (
        (daily_pdf.seen - daily_pdf.expected) ** 2 / daily_pdf.expected
    ).dropna()
    dispersion = max(
        1,
        np.expm1(np.log1p(squared_residuals).round(2).median())
        / MEDIAN_SQUARED_RESIDUAL,
    )
    n_dates = (daily_pdf.report_date.max() - daily_pdf.report_date.min()).days + 1
    min_score = dispersion * log(len(zones) * n_dates * (n_dates + 1) / 2 / 0.05)
    cylinders = sorted(
        (
            -np.float32(score),
            hops,
            centre,
            first,
            last,
            get_cluster_cells(zone_pdf, first, last),
        )
        for hops, centre, members in zones
        for zone_pdf in [daily_pdf[daily_pdf.code.isin(members)]]
        for score, first, last in select_best_runs(zone_pdf, min_score)
    )
    counts_by_cell = daily_pdf.set_index(["code", "report_date"])

    def sum_counts(cells):
        return counts_by_cell[counts_by_cell.index.isin(cells)].sum()

    owner_by_cell = {}
    cluster_ids = np.arange(len(cylinders))
    marginal_scores = np.zeros(len(cylinders))
    for rank, (*_, first, last, cylinder_cells) in enumerate(cylinders):
        for owner in {owner_by_cell.setdefault(cell, rank) for cell in cylinder_cells}:
            *_, start, end, _ = cylinders[owner]
            overlap = min(last, end) - max(first, start)
            if 2 * (overlap.days + 1) >= max(last - first, end - start).days + 1:
                ids_to_merge = cluster_ids[[rank, owner]]
                cluster_ids[cluster_ids == ids_to_merge.max()] = ids_to_merge.min()
        observed, expected = sum_counts(
            {cell for cell in cylinder_cells if owner_by_cell[cell] == rank}
        )
        marginal_scores[rank] = (
            observed * log(observed / expected) - observed + expected
            if observed > expected
            else 0
        )
    expected_rows = []
    is_included = marginal_scores >= dispersion * log(n_dates / 0.05)
    for cluster_id in set(cluster_ids[marginal_scores >= min_score]):
        cells = {
            cell
            for cell, rank in owner_by_cell.items()
            if cluster_ids[rank] == cluster_id and is_included[rank]
        }
        codes, dates = map(set, zip(*cells))
        centre, cases = cylinders[cluster_id][2], sum_counts(cells).seen
        expected_rows += [
            (centre, min(dates), max(dates), code, cases) for code in codes
        ]
    actual_df = geography.space_time_cluster_scan(spark, odd_tables)
    assert collect_sorted(actual_df, *CLUSTER_COLUMNS, "cluster_cases") == sorted(
        expected_rows
    )


def test_clusters_are_significant_and_match_recomputed_statistics(spark, sample_tables):
    daily_pdf = load_observed_and_expected(sample_tables).assign(claims=0)
    clusters_pdf = geography.space_time_cluster_scan(spark, sample_tables).toPandas()
    for _, members in clusters_pdf.groupby(["origin_code", "start_date"]):
        cluster, rows = members.iloc[0], list(members.itertuples())
        assert cluster.n_municipalities == len(members) and cluster.p_value <= 0.05
        assert cluster.relative_risk > 1
        if all(row.n_days == (row.last_date - row.first_date).days + 1 for row in rows):
            in_cluster = False
            for row in rows:
                in_date_range = daily_pdf.report_date.between(
                    row.first_date, row.last_date
                )
                in_cluster |= in_date_range & (daily_pdf.code == row.municipality_code)
            daily_pdf.loc[in_cluster, "claims"] += 1
            observed = daily_pdf.seen[in_cluster].sum()
            expected = daily_pdf.expected[in_cluster].sum()
            assert (cluster.cluster_cases, cluster.cluster_expected) == (
                observed,
                pytest.approx(expected),
            )
            score = observed * log(observed / expected) - observed + expected
            assert cluster.log_likelihood_ratio == pytest.approx(score)
    assert daily_pdf.claims.max() == 1
