"""Batched execution of a NumPy model over many short series."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SeriesModel = Callable[..., tuple[np.ndarray, ...]]


def map_series(
    df: DataFrame, keys: Sequence[str], model: SeriesModel, schema: str
) -> DataFrame:
    """Apply ``model`` to each series and return ``keys`` plus the output columns in ``schema``.

    Keys must be non-null. ``model`` receives a series' non-key columns as arrays, sorted by the
    first of them. Unlike ``applyInArrow``, this sends many series to Python in one batch, which
    halves the runtime for short series.
    """
    value_cols = [name for name in df.columns if name not in keys]
    output_schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(schema)])
    output_cols = output_schema.names

    def find_series_starts(batch: pa.RecordBatch) -> list[int]:
        key_changes = [pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys]
        is_start = np.any(
            [mask.to_numpy(zero_copy_only=False) for mask in key_changes], axis=0
        )
        return [0, *(np.flatnonzero(is_start) + 1).tolist()]

    def fit_batch(batch: pa.RecordBatch, bounds: list[int]) -> pa.RecordBatch:
        arrays = [batch[name].to_numpy(zero_copy_only=False) for name in value_cols]
        fits = [
            model(*[array[start:end] for array in arrays])
            for start, end in pairwise(bounds)
        ]
        key_indices = np.repeat(bounds[:-1], [len(columns[0]) for columns in fits])
        output_arrays = [np.concatenate(parts) for parts in zip(*fits)]
        return pa.record_batch(
            [*[batch[key].take(key_indices) for key in keys], *output_arrays],
            output_cols,
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buffer the last series of each batch, since it may continue in the next one.
        pending = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            starts = find_series_starts(batch)
            if len(starts) > 1:
                yield fit_batch(batch, starts)
            pending = [batch.slice(starts[-1])]
        for batch in pending:
            yield fit_batch(batch, [0, batch.num_rows])

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, value_cols[0])
    return sorted_df.mapInArrow(fit_partition, output_schema)
