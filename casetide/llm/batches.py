"""Arrow UDF helpers that apply a model to whole texts in slices of a few megabytes."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Target input size per model call, in text bytes or list elements. Longer values are never split.
SLICE_SIZE = 2 * 2**20

ArrayFunction = Callable[[pa.Array], pa.Array]


def sanitize_text(column: Column | str) -> Column:
    """Replace null with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def make_batch_udf(
    spark: SparkSession, batch_fn: ArrayFunction, result_type: pa.DataType
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to slices of a string or list column.

    ``batch_fn`` is broadcast along with any model it references, so the caller must bound the
    model's size. Each Python worker deserializes it once and reuses it across tasks.
    """
    broadcast_fn = spark.sparkContext.broadcast(_CloudPickleWrapper(batch_fn))

    @F.arrow_udf(from_arrow_type(result_type))
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_fn.value, iter_slices(batch))
        # Arrow's memory pool would otherwise retain freed buffers while the worker runs other models.
        pa.default_memory_pool().release_unused()

    return map_slices


def with_udf_fields(
    df: DataFrame,
    input_col: Column,
    batch_fn: ArrayFunction,
    result_type: pa.StructType,
) -> DataFrame:
    """Apply ``batch_fn`` to ``input_col`` and add or replace a column for each result field."""
    result = make_batch_udf(df.sparkSession, batch_fn, result_type)(input_col)
    return df.withColumns({name: result[name] for name in result_type.names})


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of strings or lists, each exceeding ``slice_size`` by at most its last value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // slice_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (values[start:end] for start, end in pairwise([*starts, len(values)]))


def concat_index_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class _CloudPickleWrapper:
    """Serializes a value with cloudpickle, like a task closure. A plain broadcast would omit code."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)
