"""Incremental job that updates case statistics and a change log from reports and corrections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.jobs.stores import WINDOW_KEY, dates_within_reach, days_near
from casetide.operators import corrections
from casetide.operators.corrections import CELL_SCHEMA, DAY
from casetide.partitioning import repartition_by_row_count, estimate_row_count
from casetide.sources.stored import KeyedTable, StoredTable
from casetide.workspace import checkpoint

METRIC_COLUMNS = ["n_days", "cases", "cases_avg", "cases_stddev"]
CHANGE_TYPES = ("inserted", "updated", "deleted")
_KEY_SCHEMA = "municipality string, window_date date"
_METRIC_SCHEMA = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
WINDOW_SCHEMA = f"{_KEY_SCHEMA}, {_METRIC_SCHEMA}"
LOG_SCHEMA = f"run_date date, {_KEY_SCHEMA}, outcome string, {_METRIC_SCHEMA}"


class IncrementalStatisticsStore:
    """Store for corrected daily counts, per-window case statistics and a per-run change log.

    Each run commits to the three tables in sequence, deriving each commit from the previous one.
    Retrying an interrupted run completes it, and this must be done before the next run starts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._cells = KeyedTable(
            spark, f"{path}/cells", CELL_SCHEMA, DAY, "report_date"
        )
        self.log = StoredTable(spark, f"{path}/log", LOG_SCHEMA)
        self._windows = KeyedTable(
            spark, f"{path}/windows", WINDOW_SCHEMA, WINDOW_KEY, dated_by="window_date"
        )

    def refresh(
        self, run_date: date, reports_df: DataFrame, corrections_df: DataFrame
    ) -> None:
        """Load one run's reports and corrections. Rerunning a completed date is a no-op."""
        change_id = f"run-{run_date}"
        if not self._cells.has(change_id):
            self._cells.commit(
                change_id, self._revised_cells(reports_df, corrections_df)
            )
        if not self.log.has(change_id):
            changed_df = self._changed_windows(change_id)
            self.log.commit(
                change_id, changed_df.withColumn("run_date", F.lit(run_date))
            )
        self._windows.commit(change_id, self.log.read_change(change_id))

    def read(self) -> DataFrame:
        """Return the current windows, excluding tombstones (deleted windows with null metrics)."""
        return self._windows.read().filter(F.col("n_days").isNotNull())

    def _revised_cells(
        self, reports_df: DataFrame, corrections_df: DataFrame
    ) -> DataFrame:
        new_cells_df = checkpoint(corrections.build_reported_cells(reports_df))
        affected_keys_df = (
            new_cells_df.select(DAY).union(corrections_df.select(DAY)).distinct()
        )
        existing_df = self._cells.read(dates_within_reach(affected_keys_df, 0)).join(
            affected_keys_df, DAY, "left_semi"
        )
        return corrections.merge_cells_and_corrections(
            existing_df.unionByName(new_cells_df), corrections_df
        )

    def _changed_windows(self, change_id: str) -> DataFrame:
        """Diff the old and new windows, deriving both from the cells in one shuffle by municipality."""
        revised_df = self._cells.read_change(change_id)
        previous_df = self._cells.read(dates_within_reach(revised_df), before=change_id)
        cases = corrections.day_cases_or_null()
        is_revised = F.col("is_revised")
        versions_df = (
            days_near(previous_df, revised_df)
            .withColumn("is_revised", F.lit(False))
            .unionByName(revised_df.withColumn("is_revised", F.lit(True)))
            .select(*DAY, is_revised, cases.alias("cases"))
        )
        n_rows = estimate_row_count(previous_df) + estimate_row_count(revised_df)
        daily_df = (
            repartition_by_row_count(versions_df, ["municipality"], n_rows, always=True)
            .groupBy(*DAY)
            .agg(
                F.max(F.when(~is_revised, F.col("cases"))).alias("old"),
                F.max_by("cases", is_revised).alias("new"),
            )
        )
        changed_df = corrections.differing_windows(
            daily_df, {name: name for name in METRIC_COLUMNS}, CHANGE_TYPES
        )
        return changed_df.withColumnsRenamed(
            {f"new_{name}": name for name in METRIC_COLUMNS}
        )
