"""Space-time scan statistic for outbreak detection (Kulldorff, 2001; Neill et al., 2005).

Expected cases are each date's national cases, allocated to the reporting municipalities in
proportion to population. A zone is a municipality, alone or with all its neighbours, and a cylinder
is a zone over a run of days. Each cylinder is scored by the Poisson log likelihood ratio of its
observed against its expected cases.

Under the null hypothesis, a score reaches s with probability at most exp(-s), by the Chernoff
bound. Multiplying by the number of cylinders (Bonferroni correction) gives a conservative p-value
for the whole scan without Monte Carlo simulation. Real counts are overdispersed relative to
Poisson, so scores are first divided by the dispersion of a typical municipality-day.

An outbreak can span several zones and need not start everywhere at once. Significant cylinders that
share a municipality for at least half of each one's run are therefore merged into one cluster, of
any size and shape. With a lower overlap threshold, municipalities with high counts all year would
chain the surrounding outbreaks into a single nationwide cluster.
"""

from math import expm1, log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.definitions import CODE_COLUMN
from casetide.functions.measures import sum_columns
from casetide.models.batching import map_series
from casetide.operators.daily import aggregate_daily_cases
from casetide.operators.geography import border_graph
from casetide.operators.graph import Adjacency, connected_components
from casetide.operators.incidence import filter_populated
from casetide.partitioning import repartition_by_row_count, with_group_totals
from casetide.workspace import checkpoint

ZONE_KEYS = ["centre_code", "crossings"]
CELL_KEYS = [CODE_COLUMN, "report_date"]
RUN_SCHEMA = (
    "start_date date, end_date date, cases bigint, expected double, score double"
)
# Median of the chi-squared distribution with one degree of freedom.
MEDIAN_SQUARED_RESIDUAL = 0.4549


def scan_space_time_clusters(
    reports: DataFrame,
    register: DataFrame,
    borders: DataFrame,
    significance: float = 0.05,
) -> DataFrame:
    """Return the significant clusters, with one row per member municipality.

    Each zone contributes its highest-scoring non-overlapping runs, of any length. A cluster is
    identified by its ``start_date`` and ``origin_code``, the lowest member code on that date. Its
    ``centre_code`` and ``p_value`` come from its best cylinder. Each municipality-day belongs to at
    most one cluster, so ``n_days`` counts the dates from ``first_date`` through ``last_date`` on
    which the municipality is a member.
    """
    days = compute_expected_cases(reports, register)
    graph = _build_populated_graph(register, borders)
    n_dates, dispersion = _estimate_span_and_dispersion(days)
    n_zones = 2 * filter_populated(register).count()
    n_cylinders = max(1, n_zones * n_dates * (n_dates + 1) / 2)
    min_score = dispersion * log(n_cylinders / significance)
    series = _PackedSeries(days)
    runs = _find_best_runs(_aggregate_zone_days(days, series, graph), min_score)
    memberships = _find_contributing_members(_rank_cylinders(runs), series, graph)
    members = _build_cluster_members(
        memberships, days, graph, dispersion * log(max(1, n_dates) / significance)
    )
    clusters = with_group_totals(
        members,
        ["cluster"],
        salt=CODE_COLUMN,
        best=(F.min, "strongest"),
        evidence=(F.max, "gain"),
        start=(F.min, F.struct("first_date", CODE_COLUMN)),
        end_date=(F.max, "last_date"),
        n_municipalities=(F.sum, F.lit(1)),
        cluster_cases=(F.sum, "cases"),
        cluster_expected=(F.sum, "expected"),
    )
    cases = F.col("cluster_cases")
    expected = F.col("cluster_expected")
    return clusters.filter(F.col("evidence") >= min_score).select(
        "best.centre_code",
        F.col("start.first_date").alias("start_date"),
        "end_date",
        CODE_COLUMN,
        "n_municipalities",
        cases,
        expected,
        (cases / expected).alias("relative_risk"),
        _log_likelihood_ratio(cases, expected).alias("log_likelihood_ratio"),
        (n_cylinders * F.exp(-F.col("evidence") / dispersion)).alias("p_value"),
        F.col(f"start.{CODE_COLUMN}").alias("origin_code"),
        "first_date",
        "last_date",
        "n_days",
    )


def compute_expected_cases(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Compute observed and expected cases per municipality and reported day.

    Negative counts are clamped to 0. ``expected`` is ``population`` times that date's national
    ``rate``.
    """
    days = checkpoint(
        aggregate_daily_cases(reports, CODE_COLUMN)
        .join(filter_populated(register), CODE_COLUMN)
        .select(
            CODE_COLUMN,
            "report_date",
            "population",
            F.greatest("cases", F.lit(0)).alias("cases"),
        )
    )
    # Safe to broadcast: one row per date.
    rates = days.groupBy("report_date").agg(
        (F.sum("cases") / F.sum("population")).alias("rate")
    )
    expected = F.col("population") * F.col("rate")
    return days.join(F.broadcast(checkpoint(rates)), "report_date").select(
        CODE_COLUMN,
        "report_date",
        "cases",
        expected.alias("expected"),
        "population",
        "rate",
    )


class _PackedSeries:
    """The output of ``compute_expected_cases``, packed into one row per municipality.

    Every zone and cylinder needs its members' daily counts. Shuffling them as arrays of small
    integers takes a fraction of the bytes of one row per day with its expected cases.
    """

    def __init__(self, days: DataFrame):
        self.n_days = days.count()
        self._rates = checkpoint(days.select("report_date", "rate").distinct())
        self.rows = checkpoint(
            repartition_by_row_count(days, [CODE_COLUMN], self.n_days, always=True)
            .groupBy(CODE_COLUMN, "population")
            .agg(
                F.sort_array(F.collect_list(F.struct("report_date", "cases"))).alias(
                    "days"
                )
            )
            .selectExpr(
                CODE_COLUMN,
                "population",
                "days.report_date as dates",
                "days.cases as counts",
            )
        )

    def unpacked(self, df: DataFrame) -> DataFrame:
        """Explode packed series into one row per day, with observed and expected cases."""
        return (
            df.select("*", F.posexplode("dates").alias("at", "report_date"))
            .join(F.broadcast(self._rates), "report_date")
            .selectExpr("*", "counts[at] as cases", "population * rate as expected")
        )


def _estimate_span_and_dispersion(days: DataFrame) -> tuple[int, float]:
    """Return the date span in days and a typical day's variance relative to Poisson, at least 1."""
    squared_residual = F.try_divide(
        (F.col("cases") - F.col("expected")) ** 2, "expected"
    )
    n_dates, log_median = days.agg(
        F.datediff(F.max("report_date"), F.min("report_date")) + 1,
        # Rounding the logs to two decimals keeps cardinality low, so the exact median is cheap.
        F.median(F.rint(100 * F.log1p(squared_residual))) / 100,
    ).first()
    return n_dates or 0, max(1.0, expm1(log_median or 0.0) / MEDIAN_SQUARED_RESIDUAL)


def _build_populated_graph(register: DataFrame, borders: DataFrame) -> Adjacency:
    for key in (CODE_COLUMN, "neighbour_code"):
        borders = borders.join(
            filter_populated(register).select(CODE_COLUMN).toDF(key), key, "left_semi"
        )
    return border_graph(borders)


def _aggregate_zone_days(
    days: DataFrame, series: _PackedSeries, graph: Adjacency
) -> DataFrame:
    """Sum observed and expected cases per zone for each date on which a member reported.

    A zone centred on a high-degree node has one partial sum per salt bucket (``lane``).
    """
    value_cols = ["report_date", "cases", "expected"]
    singletons = days.select(
        F.col(CODE_COLUMN).alias("centre_code"),
        F.lit(0).alias("crossings"),
        *value_cols,
    )
    members = graph.step(series.rows.hint("merge"), CODE_COLUMN, stay=True)
    salted = members.withColumn("lane", graph.lane("neighbour", CODE_COLUMN))
    by_zone = repartition_by_row_count(
        salted, ["neighbour", "lane"], series.n_days, always=True
    )
    return singletons.unionByName(
        series.unpacked(by_zone)
        .groupBy("neighbour", "lane", "report_date")
        .agg(*sum_columns(["cases", "expected"]))
        .select(
            F.col("neighbour").alias("centre_code"),
            F.lit(1).alias("crossings"),
            *value_cols,
        )
    )


def _explode_zone_members(zones: DataFrame, graph: Adjacency) -> DataFrame:
    """Expand each row into one row per municipality in its zone."""
    neighbours = graph.step(zones.filter(F.col("crossings") == 1), "centre_code")
    centres = zones.withColumn(CODE_COLUMN, F.col("centre_code"))
    return centres.unionByName(neighbours.withColumnRenamed("neighbour", CODE_COLUMN))


def _find_best_runs(zone_days: DataFrame, min_score: float) -> DataFrame:
    """Greedily select each zone's highest-scoring non-overlapping runs."""

    def select_runs(
        dates: np.ndarray, daily_cases: np.ndarray, daily_expected: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        dates, offsets = np.unique(dates, return_index=True)
        daily_cases, daily_expected = np.add.reduceat(
            daily_cases, offsets
        ), np.add.reduceat(daily_expected, offsets)
        # Starting or ending on a day without excess cases would only lower a run's score.
        has_excess = daily_cases > daily_expected
        starts = np.flatnonzero(has_excess)[:, None]
        ends = starts + np.arange(len(dates))
        is_run = has_excess.take(ends, mode="clip") & (ends < len(dates))
        first = np.broadcast_to(starts, ends.shape)[is_run]
        last = ends[is_run]
        # Sum from each start: differencing one prefix sum would lose precision after a huge value.
        cases, expected = (
            x.take(ends, mode="clip").cumsum(axis=1)[is_run]
            for x in (daily_cases, daily_expected)
        )
        score = np.where(
            cases > expected, cases * np.log(cases / expected) - cases + expected, 0
        )

        selected = []
        candidates = np.flatnonzero(score >= min_score)
        while candidates.size:
            best = candidates[score[candidates].argmax()]
            selected.append(best)
            candidates = candidates[
                (last[candidates] < first[best]) | (first[candidates] > last[best])
            ]
        metrics = cases[selected], expected[selected], score[selected]
        return dates[first[selected]], dates[last[selected]], *metrics

    return map_series(zone_days, ZONE_KEYS, select_runs, RUN_SCHEMA)


def _rank_cylinders(runs: DataFrame) -> DataFrame:
    """Assign each cylinder a unique ``rank``, lowest for the highest score."""
    # Cast to float so zones with the same reporting members tie, regardless of summation order.
    sort_keys = [F.col("score").cast("float").desc(), "crossings", "centre_code"]
    sorted_runs = checkpoint(runs).orderBy(*sort_keys)
    return checkpoint(sorted_runs.withColumn("rank", F.monotonically_increasing_id()))


def _find_contributing_members(
    cylinders: DataFrame, series: _PackedSeries, graph: Adjacency
) -> DataFrame:
    """Return one row per ``cylinder`` and member that adds to its score, with the run's dates.

    A zone on the edge of an outbreak is also significant and would include unaffected members.
    Members are excluded if their cases are more likely at the expected rate than at the cylinder's
    relative risk.
    """
    members = _explode_zone_members(cylinders, graph).select(
        F.struct("rank", "centre_code", "score", "start_date", "end_date").alias(
            "cylinder"
        ),
        CODE_COLUMN,
        "start_date",
        "end_date",
        (F.col("cases") / F.col("expected")).alias("risk"),
    )
    support = F.col("cases") * F.log("risk") - F.col("expected") * (F.col("risk") - 1)
    return checkpoint(
        series.unpacked(
            graph.join(members, series.rows, CODE_COLUMN, salt="cylinder.rank")
        )
        .filter(_is_in_run(F.col("report_date")))
        .groupBy("cylinder", CODE_COLUMN, "start_date", "end_date")
        .agg(F.sum(support).alias("support"))
        .filter(F.col("support") > 0)
    )


def _is_in_run(day: Column) -> Column:
    return day.between(F.col("start_date"), F.col("end_date"))


def _explode_run_dates(memberships: DataFrame) -> DataFrame:
    day_offset = F.explode(F.sequence(F.lit(0), F.datediff("end_date", "start_date")))
    exploded = memberships.withColumn("ahead", day_offset)
    return exploded.withColumn("report_date", F.date_add("start_date", "ahead"))


def _log_likelihood_ratio(cases: Column, expected: Column) -> Column:
    log_ratio = cases * F.log(cases / expected) - cases + expected
    return F.when(cases > expected, log_ratio).otherwise(0)


def _build_cluster_members(
    memberships: DataFrame, days: DataFrame, graph: Adjacency, min_gain: float
) -> DataFrame:
    """Return the dates, totals and ``strongest`` cylinder per ``cluster`` and municipality.

    Cylinders covering the same municipality-day are linked to the strongest one rather than
    pairwise, which keeps the edge count linear. The part of a cylinder not covered by stronger ones
    must score at least ``min_gain`` on its own, or clusters would pick up noise at their boundaries.
    """
    cells = checkpoint(
        _explode_run_dates(memberships)
        .groupBy(*CELL_KEYS)
        .agg(F.min("cylinder").alias("strongest"))
        .withColumn("node", F.col("strongest.rank"))
        .join(days, CELL_KEYS, "left")
    )
    gain = F.least(
        _log_likelihood_ratio(F.sum("cases"), F.sum("expected")),
        F.max("strongest.score"),
    )
    gains = cells.groupBy("node").agg(gain.alias("gain"))
    start_cols = ["start_date", "strongest.start_date"]
    end_cols = ["end_date", "strongest.end_date"]
    overlap_days = F.datediff(F.least(*end_cols), F.greatest(*start_cols)) + 1
    max_run_days = F.greatest(*map(F.datediff, end_cols, start_cols)) + 1
    assigned = cells.groupBy(CODE_COLUMN, "node", "strongest").agg(
        F.collect_list("report_date").alias("dates")
    )
    edges = (
        graph.join(memberships, assigned, CODE_COLUMN, salt="cylinder.rank")
        .filter(F.exists("dates", _is_in_run))
        .filter(2 * overlap_days >= max_run_days)
        .selectExpr("0L as graph", "node", "cylinder.rank as neighbour")
        .filter(F.col("node") != F.col("neighbour"))
        .distinct()
    )
    return checkpoint(
        cells.join(gains.filter(F.col("gain") >= min_gain), "node")
        .join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("cluster"), CODE_COLUMN)
        .agg(
            F.min("strongest").alias("strongest"),
            F.max("gain").alias("gain"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.count("*").alias("n_days"),
            *sum_columns(["cases", "expected"]),
        )
    )
