"""State for streaming sliding windows: the daily sums that open windows still need.

A window includes every report that arrived before it closed, so it needs no state of its own and is
built from the daily sums when it closes. Many municipalities share one state row, because the
state store's per-row overhead far exceeds the cost of the few numbers involved.

In this module, dates are integer days of stream time and names are binary.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from casetide.definitions import MEASURES
from casetide.functions.dates import SECONDS_PER_DAY
from casetide.streaming.packs import (
    arrived_blocks,
    in_packs,
    pack,
    unpack,
    with_pack_watermark,
)

# Number of state rows that municipalities are hashed into. Changing it invalidates checkpoints.
STATE_GROUPS = 512
STATE_SCHEMA = "first_open bigint, days binary"
# A state row's serialized daily sums, and the range [``first``, ``stop``) of windows to emit.
CLOSING_SCHEMA = "days binary, first bigint, stop bigint"
DAY_MS = SECONDS_PER_DAY * 1_000


def day_columns(measure: str, days: int) -> list[str]:
    """Return the column names for a window's reported days, latest first (0 beyond ``n_days``)."""
    return [f"{measure}_{i}" for i in range(days)]


def state_group_key() -> Column:
    """Return the hash bucket that identifies a municipality's state row."""
    return F.pmod(F.xxhash64("municipality"), F.lit(STATE_GROUPS))


def close_windows(
    daily: DataFrame,
    days: int,
    measures: Sequence[str] = MEASURES,
    lateness_days: int = 0,
    mark_front: bool = False,
) -> DataFrame:
    """Emit each window, with its ``day_columns``, in the batch where the watermark has passed it.

    ``daily`` has ``municipality``, ``day``, ``province`` and the measures, with any number of rows
    per day. The watermark trails the max day of all earlier batches by ``lateness_days``.
    With ``mark_front``, the last closed window always has a sentinel row with a null municipality.
    """
    schema = pa.schema(
        {"municipality": pa.binary(), "day": pa.int64(), "province": pa.binary()}
        | dict.fromkeys(measures, pa.int64())
    )
    aggregations = [("province", "min"), *[(measure, "sum") for measure in measures]]
    columns_by_measure = {measure: day_columns(measure, days) for measure in measures}

    def aggregate_by_day(table: pa.Table, *extra_keys: str) -> pa.Table:
        groups = table.group_by([*extra_keys, "municipality", "day"], use_threads=False)
        return groups.aggregate(aggregations).rename_columns(
            [*extra_keys, *schema.names]
        )

    def aggregate_block(block: pa.Table) -> pa.Table:
        sums = aggregate_by_day(block, "group")
        if not mark_front:
            return sums
        # The last window to close ends one day before the max day, so the sentinel goes there.
        sentinel = dict.fromkeys(["group", *measures], 0) | {
            "day": pc.max(sums["day"]).as_py() - 1
        }
        return pa.concat_tables([sums, pa.Table.from_pylist([sentinel], sums.schema)])

    def build_windows(daily_sums: pa.Table, first: int, stop: int) -> pa.Table:
        municipalities = (
            daily_sums["municipality"].combine_chunks().dictionary_encode("encode")
        )
        # This composite key orders each municipality's days and keeps municipalities far apart.
        sort_key = (
            municipalities.indices.to_numpy().astype(np.int64) << 32
        ) + daily_sums["day"].to_numpy()
        order = sort_key.argsort()
        daily_sums = daily_sums.take(order)
        sort_key = sort_key[order]
        day = daily_sums["day"].to_numpy()
        offsets = np.arange(days)
        window_ends = day[:, None] + offsets
        gaps = np.diff(sort_key, append=sort_key[-1] + days)[:, None]
        latest_idx, end_offset = np.nonzero(
            (offsets < gaps) & (first <= window_ends) & (window_ends < stop)
        )
        n_days = (
            latest_idx
            + 1
            - sort_key.searchsorted(sort_key[latest_idx] + end_offset - days, "right")
        )
        window_columns = {
            "municipality": daily_sums["municipality"].take(latest_idx),
            "province": daily_sums["province"].take(latest_idx),
            "window_day": day[latest_idx] + end_offset,
            "day": day[latest_idx],
            "n_days": n_days,
        }
        for measure in measures:
            values = (
                daily_sums[measure]
                .to_numpy()
                .take(latest_idx - offsets[:, None], mode="clip")
            )
            window_columns |= zip(
                columns_by_measure[measure], values * (offsets[:, None] < n_days)
            )
        return pa.table(window_columns)

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, first, stop in zip(*batch.columns):
                yield from build_windows(
                    unpack(packed.as_py()), first.as_py(), stop.as_py()
                ).to_batches()

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        first_open = state.getCurrentWatermarkMs() // DAY_MS

        def drop_expired(table: pa.Table) -> pa.Table:
            return table.filter(pc.greater(table["day"], first_open - days))

        daily_sums = schema.empty_table()
        if state.exists:
            prev_first_open, packed = state.get
            daily_sums = unpack(packed)
            if prev_first_open < first_open:
                yield pd.DataFrame(
                    {"days": [packed], "first": [prev_first_open], "stop": [first_open]}
                )
                daily_sums = drop_expired(daily_sums)
        for block in arrived_blocks(batches):
            daily_sums = aggregate_by_day(
                pa.concat_tables(
                    [daily_sums, drop_expired(block)], promote_options="default"
                )
            )
        if daily_sums.num_rows:
            state.update((first_open, pack(daily_sums)))
            state.setTimeoutTimestamp(state.getCurrentWatermarkMs() + 1)
        elif state.exists:
            state.remove()

    bigint_columns = [
        "window_day",
        "day",
        "n_days",
        *[name for names in columns_by_measure.values() for name in names],
    ]
    output_schema = "municipality binary, province binary, " + ", ".join(
        f"{x} bigint" for x in bigint_columns
    )
    packed_df = in_packs(
        daily.select(state_group_key().alias("group"), *schema.names),
        aggregate_block,
        "day",
    )
    return (
        with_pack_watermark(packed_df, DAY_MS, f"{lateness_days} days")
        .groupBy("group")
        .applyInPandasWithState(
            update_state,
            CLOSING_SCHEMA,
            STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .mapInArrow(emit_windows, output_schema)
    )
