"""Restatements and withdrawals of daily totals.

A cell is one measure for one municipality and date. A cell table has one row per municipality and
date, with a null measure for each missing cell. Each measure has a ``<measure>_version`` column
identifying the correction that last set it. Comparing versions makes applying corrections
idempotent and independent of their arrival order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.definitions import MEASURES, WINDOW_DAYS
from casetide.functions.measures import is_measure, number
from casetide.functions.moments import moment_terms, with_avg_and_stddev
from casetide.operators.windows import (
    date_range_window,
    running_sum_delta,
    build_window_rows,
    with_running_sums,
)
from casetide.partitioning import broadcast_if_small, repartition_by_row_count

DAY = ["municipality", "report_date"]
VERSION_TYPE = "struct<issued_at: timestamp_ntz, correction_id: bigint>"
VERSIONS = [f"{measure}_version" for measure in MEASURES]
CELL_SCHEMA = "municipality string, report_date date, " + ", ".join(
    f"{measure} bigint, {measure}_version {VERSION_TYPE}" for measure in MEASURES
)


def build_reported_cells(reports: DataFrame) -> DataFrame:
    """Aggregate reports into uncorrected cells with null versions."""
    totals = [
        F.sum(F.when(is_measure(name), number())).alias(name) for name in MEASURES
    ]
    null_versions = dict.fromkeys(VERSIONS, F.lit(None).cast(VERSION_TYPE))
    return reports.groupBy(*DAY).agg(*totals).withColumns(null_versions)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each municipality, date and measure.

    Each ``<measure>_fix`` struct holds the version and the total, which is null if withdrawn.
    """
    correction = F.struct(
        F.struct("issued_at", "correction_id").alias("version"),
        F.when(~F.col("withdrawn"), number()).alias("total"),
    )
    latest_aggs = [
        F.max(F.when(is_measure(name), correction)).alias(f"{name}_fix")
        for name in MEASURES
    ]
    return corrections.groupBy(*DAY).agg(*latest_aggs)


def compute_corrected_cells(cells: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return only the rows that the corrections update or insert, with their new values."""
    # Semi-join first to avoid shuffling unaffected cells when there are few corrections.
    affected_cells = cells.join(
        broadcast_if_small(corrections.select(DAY).distinct()), DAY, "left_semi"
    )
    cells_with_corrections = get_latest_corrections(corrections).join(
        affected_cells, DAY, "left"
    )
    return _fixed(
        cells_with_corrections.filter(F.greatest(*map(_is_superseded, MEASURES)))
    )


def merge_cells_and_corrections(cells: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge stored and new ``cells`` with corrections into one row per municipality and date.

    Reported values are summed, unless a correction has set the cell.
    """
    agg_exprs = []
    for measure, version in zip(MEASURES, VERSIONS):
        corrected_total = F.sum(F.when(F.col(version).isNotNull(), F.col(measure)))
        total = F.when(F.count(version) > 0, corrected_total).otherwise(F.sum(measure))
        agg_exprs += [total.alias(measure), F.max(version).alias(version)]
    daily_cells = cells.groupBy(*DAY).agg(*agg_exprs)
    return _fixed(daily_cells.join(get_latest_corrections(corrections), DAY, "full"))


def _is_superseded(measure: str) -> Column:
    correction = F.col(f"{measure}_fix")
    version = F.col(f"{measure}_version")
    return correction.isNotNull() & (
        version.isNull() | (correction["version"] > version)
    )


def _fixed(cells_with_corrections: DataFrame) -> DataFrame:
    columns = [
        F.when(_is_superseded(measure), F.col(f"{measure}_fix.{field}"))
        .otherwise(F.col(name))
        .alias(name)
        for measure, version in zip(MEASURES, VERSIONS)
        for field, name in {"total": measure, "version": version}.items()
    ]
    return cells_with_corrections.select(*DAY, *columns)


def cells_to_daily_counts(cells: DataFrame) -> DataFrame:
    """Drop days with no cells, fill null measures with 0 and flag corrected days."""
    return cells.filter(F.coalesce(*MEASURES).isNotNull()).select(
        *DAY,
        *[F.coalesce(measure, F.lit(0)).alias(measure) for measure in MEASURES],
        F.coalesce(*VERSIONS).isNotNull().alias("corrected"),
    )


def restated_windows(reports: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return old and new case statistics for windows that corrections add, change or remove."""
    latest_corrections = get_latest_corrections(corrections).select(
        *DAY,
        *[
            F.col(f"{measure}_fix").isNotNull().alias(f"{measure}_fixed")
            for measure in MEASURES
        ],
        *[
            F.col(f"{measure}_fix.total").alias(f"{measure}_total")
            for measure in MEASURES
        ],
    )
    combined = (
        build_reported_cells(reports)
        .drop(*VERSIONS)
        .unionByName(latest_corrections, allowMissingColumns=True)
    )
    corrected_measures = [
        F.expr(f"if({measure}_fixed, {measure}_total, {measure})")
        for measure in MEASURES
    ]
    days = (
        repartition_by_row_count(combined, ["municipality"], always=True)
        .groupBy(*DAY)
        .agg(*[F.max(column).alias(column) for column in combined.drop(*DAY).columns])
        .select(
            *DAY,
            day_cases_or_null().alias("old"),
            day_cases_or_null(corrected_measures).alias("new"),
        )
    )
    figures = {"cases": "cases", "avg": "cases_avg", "stddev": "cases_stddev"}
    return differing_windows(days, figures, outcomes=("added", "changed", "removed"))


def differing_windows(
    days: DataFrame, figures: Mapping[str, str], outcomes: tuple[str, str, str]
) -> DataFrame:
    """Return the windows whose statistics differ between the ``old`` and ``new`` daily cases.

    A null value in ``days`` means that the day is absent on that side. ``figures`` maps output
    names to the statistics to compare, which are returned as ``old_<name>`` and ``new_<name>``.
    ``outcomes`` holds the labels for added, changed and removed windows.

    Only days that can share a window with a changed day are processed. Both sides share one row
    per window, and all steps reuse the same partitioning by municipality.
    """
    keys, sides = ["municipality"], ("old", "new")
    overlap_window = date_range_window(1 - WINDOW_DAYS, WINDOW_DAYS - 1, *keys)
    cumulative_window_sql = (
        "partition by municipality order by report_date rows unbounded preceding"
    )
    relevant_days = (
        days.withColumn("differs", ~F.col("old").eqNullSafe(F.col("new")))
        .withColumn("needed", F.max("differs").over(overlap_window))
        .filter("needed")
        .selectExpr(
            *DAY,
            *[
                f"last({side}, true) over ({cumulative_window_sql}) as {side}_latest"
                for side in sides
            ],
            *[f"int({side} is not null) as {side}_days" for side in sides],
            *[f"coalesce({side}, 0) as {side}" for side in sides],
        )
    )
    count_cols = {side: f"{side}_days" for side in sides}
    terms = moment_terms(sides) | {name: name for name in count_cols.values()}
    window_totals = (
        build_window_rows(with_running_sums(relevant_days, keys, terms), keys)
        .withColumns(
            {name: running_sum_delta(name, keys, WINDOW_DAYS) for name in terms}
        )
        .withColumns({name: F.nullif(name, F.lit(0)) for name in count_cols.values()})
    )
    stat_templates = {
        "n_days": "{0}_days",
        "cases": "nvl2({0}_days, {0}_latest, null)",
        "cases_avg": "{0}_avg",
        "cases_stddev": "{0}_stddev",
    }
    stat_exprs = [
        f"{stat_templates[column].format(side)} as {side}_{stat_name}"
        for side in sides
        for stat_name, column in figures.items()
    ]
    old_cols, new_cols = (
        [f"{side}_{stat_name}" for stat_name in figures] for side in ("old", "new")
    )
    added, changed, removed = outcomes
    outcome = F.nvl2(
        old_cols[0], F.nvl2(new_cols[0], F.lit(changed), F.lit(removed)), F.lit(added)
    )
    return (
        with_avg_and_stddev(window_totals, count_cols)
        .selectExpr("municipality", "window_date", *stat_exprs)
        .filter(F.array(*old_cols) != F.array(*new_cols))
        .select(
            "municipality",
            "window_date",
            outcome.alias("outcome"),
            *old_cols,
            *new_cols,
        )
    )


def day_cases_or_null(measure_cols: Sequence[Column | str] = MEASURES) -> Column:
    """Return the day's case count (default 0), or null if all of its measures are null."""
    cases = measure_cols[MEASURES.index("cases")]
    return F.when(F.coalesce(*measure_cols).isNotNull(), F.coalesce(cases, F.lit(0)))
