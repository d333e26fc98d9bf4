"""Two chained streaming stages: timestamped means of closed windows, then their weekly peaks.

The first stage writes to an intermediate table that Spark commits atomically per micro-batch, so
the second reads each batch in full and exactly once. Rows with a null municipality are heartbeats
that advance the second stage's watermark, so a week is emitted even if no later window has reports.
"""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from casetide.definitions import WINDOW_DAYS
from casetide.functions.dates import utc_midnight_seconds
from casetide.streaming import packs
from casetide.streaming.open_days import DAY_MS, day_columns, state_group_key
from casetide.streaming.publishing import STREAM_TIME_SHIFT, closed_windows
from casetide.streaming.runner import start_parquet_append

WEEK_MS = 7 * DAY_MS
# State schema for an open week. The week index is in shifted stream time.
WEEK_STATE_SCHEMA = "municipality binary, week bigint, n_windows bigint, peak_avg bigint, peak_time_ms bigint"
WINDOW_MEAN_SCHEMA = "municipality string, result_time_ms bigint, cases_avg bigint"
PEAK_SCHEMA = "municipality string, week_start date, n_windows bigint, peak_avg bigint, peak_time_ms bigint"


def timestamped_window_means(reports: DataFrame) -> DataFrame:
    """Emit each closed window's mean cases, timestamped 1 ms before its date starts in UTC."""
    with_empty_province = reports.withColumn("province", F.lit(""))
    total_expr = " + ".join(day_columns("cases", WINDOW_DAYS))
    return closed_windows(
        with_empty_province, measures=["cases"], mark_front=True
    ).select(
        "municipality",
        (utc_midnight_seconds("window_date") * 1_000 - 1).alias("result_time_ms"),
        F.expr(f"({total_expr}) div n_days as cases_avg"),
    )


def weekly_peaks(window_means: DataFrame) -> DataFrame:
    """Emit each municipality's peak mean and its earliest timestamp when a UTC week closes.

    The open weeks of many municipalities share one state row.
    """

    def aggregate_peaks(rows: pa.Table, *extra_keys: str) -> pa.Table:
        keys = [*extra_keys, "municipality", "week"]
        aggregations = {
            "n_windows": "sum",
            "peak_avg": "first",
            "peak_time_ms": "first",
        }
        sorted_rows = rows.sort_by(
            [("peak_avg", "descending"), ("peak_time_ms", "ascending")]
        )
        groups = sorted_rows.group_by(keys, use_threads=False)
        return groups.aggregate(list(aggregations.items())).rename_columns(
            [*keys, *aggregations]
        )

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        first_open_week = state.getCurrentWatermarkMs() // WEEK_MS

        def filter_open_weeks(rows: pa.Table) -> pa.Table:
            is_open = pc.greater_equal(rows["week"], first_open_week)
            return rows.filter(pc.and_(is_open, rows["municipality"].is_valid()))

        state_tables = []
        if state.exists:
            weeks = packs.unpack(state.get[0])
            if closed_packs := packs.small_packs(
                weeks.filter(pc.less(weeks["week"], first_open_week))
            ):
                yield pd.DataFrame({"pack": closed_packs})
            state_tables = [filter_open_weeks(weeks)]
        for new_rows in packs.arrived_blocks(batches):
            state_tables = [
                aggregate_peaks(
                    pa.concat_tables([*state_tables, filter_open_weeks(new_rows)])
                )
            ]
        if state_tables and state_tables[0].num_rows:
            state.update((packs.pack(state_tables[0]),))
            state.setTimeoutTimestamp((first_open_week + 1) * WEEK_MS - 1)
        elif state.exists:
            state.remove()

    is_heartbeat = F.col("municipality").isNull()
    # A heartbeat signals that its timestamp is complete, so advance its stream time by 1 ms.
    stream_time_ms = (
        F.col("result_time_ms") + is_heartbeat.cast("int") + STREAM_TIME_SHIFT * DAY_MS
    )
    peak_candidates = window_means.select(
        state_group_key().alias("group"),
        F.col("municipality").cast("binary"),
        stream_time_ms.alias("clock"),
        F.lit(1).alias("n_windows"),
        F.col("cases_avg").alias("peak_avg"),
        F.col("result_time_ms").alias("peak_time_ms"),
    ).withColumn("week", F.expr(f"clock div {WEEK_MS}"))
    packed = packs.in_packs(
        peak_candidates, lambda block: aggregate_peaks(block, "group"), "clock"
    )
    closed_weeks = (
        packs.with_pack_watermark(packed, 1, "0 seconds")
        .groupBy("group")
        .applyInPandasWithState(
            update_state,
            "pack binary",
            "weeks binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return packs.out_of_packs(closed_weeks, WEEK_STATE_SCHEMA).selectExpr(
        "string(municipality) as municipality",
        f"date_from_unix_date(int(week * 7 - {STREAM_TIME_SHIFT})) as week_start",
        "n_windows",
        "peak_avg",
        "peak_time_ms",
    )


def start_window_means(
    reports: DataFrame, output: str, progress: str, available_now: bool = False
) -> StreamingQuery:
    """Start stage one, which appends each closed window to ``<output>/windows`` exactly once."""
    sink_paths = f"{output}/windows", f"{progress}/windows"
    return start_parquet_append(
        timestamped_window_means(reports), *sink_paths, available_now
    )


def start_weekly_peaks(
    spark: SparkSession, output: str, progress: str, available_now: bool = False
) -> StreamingQuery:
    """Start stage two, which appends each closed week to ``<output>/weeks`` exactly once.

    Stage one must be started first.
    """
    window_means = spark.readStream.schema(WINDOW_MEAN_SCHEMA).parquet(
        f"{output}/windows"
    )
    sink_paths = f"{output}/weeks", f"{progress}/weeks"
    return start_parquet_append(weekly_peaks(window_means), *sink_paths, available_now)


def read_weekly_peaks(spark: SparkSession, output: str) -> DataFrame:
    """Read the weekly peaks published so far."""
    return spark.read.schema(PEAK_SCHEMA).parquet(f"{output}/weeks")
