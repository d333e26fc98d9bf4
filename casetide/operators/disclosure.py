"""Primary and secondary cell suppression for weekly counts.

Small counts are suppressed, along with enough other cells that none can be derived from a single
published total. Within a report type, each cell belongs to two groups: its municipality's time
series and its province's week. A group with multiple cells is exposed if exactly one is suppressed.

Series are first protected independently and in parallel, which leaves at most one exposed group
per province and week. These are resolved using two candidate municipalities per week, so the size
of that task is bounded by the number of weeks, regardless of the size of the province.
"""

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetide.definitions import CODE_COLUMN
from casetide.functions.dates import week_start
from casetide.functions.measures import number
from casetide.partitioning import broadcast_if_small
from casetide.workspace import checkpoint

SERIES_KEYS = ["report_type", CODE_COLUMN]
WEEK_KEYS = ["report_type", "province", "week_start"]
CELL_KEYS = [CODE_COLUMN, "report_type", "week_start"]


def apply_cell_suppression(
    reports: DataFrame, register: DataFrame, max_small_count: int = 4
) -> DataFrame:
    """Return weekly totals per registered municipality and type, with province and ``status``.

    Totals from 1 to ``max_small_count`` are ``small``. Other cells are ``masked`` only if
    publishing that one cell would expose a group. The rest are ``shown``, and their ``total`` is
    copied to ``released``.
    """
    cells = checkpoint(
        reports.groupBy(*SERIES_KEYS, week_start("report_date").alias("week_start"))
        .agg(F.sum(number()).alias("total"))
        .join(register.select(CODE_COLUMN, "province"), CODE_COLUMN)
        .withColumn("small", F.col("total").between(1, max_small_count))
    )
    protected = _suppress_within_weeks(checkpoint(_suppress_within_series(cells)))
    status = (
        F.when(F.col("small"), "small")
        .when(F.col("hidden"), "masked")
        .otherwise("shown")
    )
    released = F.when(~F.col("hidden"), F.col("total"))
    return protected.select(
        *CELL_KEYS,
        "province",
        "total",
        status.alias("status"),
        released.alias("released"),
    )


def compute_publishable_totals(cells: DataFrame) -> DataFrame:
    """Sum the output of ``apply_cell_suppression`` by series and by province and week.

    Groups that consist of a single suppressed cell are omitted.
    """
    group_totals = cells.groupingSets(
        [SERIES_KEYS, WEEK_KEYS], CODE_COLUMN, *WEEK_KEYS
    ).agg(
        F.sum("total").alias("total"),
        (F.count("*") + F.count("released") > 1).alias("safe"),
    )
    return group_totals.filter("safe").drop("safe")


def _suppress_within_series(cells: DataFrame) -> DataFrame:
    """Suppress small cells, plus a secondary cell in each series with exactly one small cell.

    Prefer a secondary cell in a week that already has small cells, then the lowest absolute total.
    """
    week_flags = cells.groupBy(*WEEK_KEYS).agg(F.bool_or("small").alias("has_small"))
    series_window = Window.partitionBy(*SERIES_KEYS)
    priority_window = series_window.orderBy(
        "small", F.desc("has_small"), F.abs("total"), "week_start"
    )
    is_secondary = (F.count_if("small").over(series_window) == 1) & (
        F.row_number().over(priority_window) == 1
    )
    flagged_cells = cells.join(broadcast_if_small(week_flags), WEEK_KEYS)
    flagged_cells = flagged_cells.withColumn(
        "hidden", F.col("small") | is_secondary
    ).drop("has_small")
    # Suppressing a cell in a series with no suppressed cells would require suppressing a second.
    is_costly = ~F.bool_or("small").over(series_window) & (
        F.count("*").over(series_window) > 1
    )
    return flagged_cells.withColumn("costly", is_costly)


def _suppress_within_weeks(cells: DataFrame) -> DataFrame:
    cost_window = Window.partitionBy(*WEEK_KEYS).orderBy(
        "costly", F.abs("total"), CODE_COLUMN
    )
    ranked_cells = cells.filter(~F.col("hidden")).withColumn(
        "place", F.row_number().over(cost_window)
    )
    candidate_keys = broadcast_if_small(
        checkpoint(ranked_cells.filter("place <= 2").select(*SERIES_KEYS).distinct())
    )
    week_counts = cells.groupBy(*WEEK_KEYS).agg(
        F.count("*").alias("week_cells"), F.count_if("hidden").alias("week_hidden")
    )
    candidates = cells.join(candidate_keys, SERIES_KEYS, "left_semi").join(
        week_counts, WEEK_KEYS
    )
    protected = candidates.groupBy("report_type", "province").applyInArrow(
        _suppress_exposed_groups, candidates.schema
    )
    return cells.join(candidate_keys, SERIES_KEYS, "left_anti").unionByName(
        protected.select(cells.columns)
    )


def _suppress_exposed_groups(cells: pa.Table) -> pa.Table:
    """Suppress cells until no group is exposed, then undo redundant suppressions.

    ``cells`` must contain complete series.
    """
    cells = cells.sort_by(
        [(name, "ascending") for name in ("costly", "total", CODE_COLUMN, "week_start")]
    )
    rows = cells.to_pylist()
    rows_by_group = defaultdict(list)
    n_cells = Counter()
    n_suppressed = Counter()
    for row in rows:
        series, week = row[CODE_COLUMN], row["week_start"]
        rows_by_group[series].append(row)
        rows_by_group[week].append(row)
        n_cells[series] += 1
        n_suppressed[series] += row["hidden"]
        n_cells[week], n_suppressed[week] = row["week_cells"], row["week_hidden"]

    def is_exposed(group: object, n_released: int = 0) -> bool:
        return n_cells[group] > 1 and n_suppressed[group] - n_released == 1

    def is_redundant(row: dict) -> bool:
        would_expose = is_exposed(row[CODE_COLUMN], n_released=1) or is_exposed(
            row["week_start"], n_released=1
        )
        return row["hidden"] and not row["small"] and not would_expose

    def toggle_suppression(row: dict) -> None:
        row["hidden"] = not row["hidden"]
        for group in (row[CODE_COLUMN], row["week_start"]):
            n_suppressed[group] += 1 if row["hidden"] else -1

    while exposed_groups := list(filter(is_exposed, rows_by_group)):
        unsuppressed_rows = [
            row for row in rows_by_group[exposed_groups[0]] if not row["hidden"]
        ]
        toggle_suppression(
            min(unsuppressed_rows, key=lambda row: n_suppressed[row["week_start"]] == 0)
        )
    while redundant_rows := list(filter(is_redundant, rows)):
        toggle_suppression(redundant_rows[-1])
    return pa.Table.from_pylist(rows, cells.schema)
