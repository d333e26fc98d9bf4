"""Helpers for starting streaming queries with the settings shared by all streaming jobs."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from casetide.definitions import REPORT_SCHEMA
from casetide.sources.stored import StoredTable
from casetide.sources.tables import fill_null_names
from casetide.workspace import resolve_hadoop_path, glob_paths

# To support chained stateful operators, Spark filters late rows by the previous batch's watermark.
# Lateness then depends on whether the stream idled or restarted between two batches. The jobs
# here have one stateful operator each, so they can use the current watermark.
REQUIRED_SETTINGS = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

# Tracking the state row count for progress metrics costs a lookup before every write.
TRACK_STATE_ROWS_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)
# State grows with the number of municipalities, so it is kept off-heap and only its changelog is
# checkpointed. Values already set on the session take precedence over these defaults.
DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    TRACK_STATE_ROWS_SETTING: "false",
    # With an isolated class loader, a stream recompiles code that its session has already compiled.
    "spark.sql.artifact.isolation.enabled": "false",
}
# By default a batch gets slightly more splits than cores, so most cores would idle half the time.
MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
SPLITS_PER_CORE = 3
# An output and its checkpoint folder each hold an empty marker file: this prefix plus a shared id.
STREAM_MARKER_PREFIX = "_stream-"
BATCH_PREFIX = "batch-"


def read_report_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream reports from Parquet files arriving in a folder or its subfolders."""
    reader = spark.readStream.schema(REPORT_SCHEMA)
    return fill_null_names(reader.parquet(path, recursiveFileLookup=True))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Queries started in the block keep their own copy."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def ensure_folders_paired(spark: SparkSession, output: str, progress: str) -> None:
    """Write matching markers to new output and checkpoint folders, and reject a mismatched pair.

    With a new checkpoint (``progress``), an existing output would skip new batches as replays. With
    an existing checkpoint, a new output would be missing all earlier batches.
    """
    output_markers, checkpoint_markers = (
        [
            path.rpartition("/")[2]
            for path in glob_paths(spark, f"{folder}/{STREAM_MARKER_PREFIX}*")
        ]
        for folder in (output, progress)
    )
    if output_markers or glob_paths(spark, f"{progress}/offsets"):
        if output_markers != checkpoint_markers:
            raise ValueError(
                f"the progress in {progress} is not that of the output in {output}"
            )
        return
    marker = (
        checkpoint_markers[0]
        if checkpoint_markers
        else f"{STREAM_MARKER_PREFIX}{uuid.uuid4().hex}"
    )
    for folder in (progress, output):
        file_system, path = resolve_hadoop_path(spark, f"{folder}/{marker}")
        file_system.createNewFile(path)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    progress: str,
    available_now: bool,
) -> StreamingQuery:
    """Start a query checkpointed at ``progress``. With ``available_now``, stop once caught up."""
    ensure_folders_paired(spark, output, progress)
    if available_now:
        writer = writer.trigger(availableNow=True)
    n_splits = SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    defaults = DEFAULT_SETTINGS | {MIN_SPLITS_SETTING: str(n_splits)}
    resolved_settings = {
        name: spark.conf.get(name, value) for name, value in defaults.items()
    }
    with settings(spark, resolved_settings | REQUIRED_SETTINGS):
        return writer.option("checkpointLocation", progress).start()


def start_parquet_append(
    stream: DataFrame, output: str, progress: str, available_now: bool
) -> StreamingQuery:
    """Append a stream to a plain Parquet table exactly once, using Spark's file sink commit log."""
    writer = stream.writeStream.format("parquet").option("path", output)
    return start(stream.sparkSession, writer, output, progress, available_now)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[str, DataFrame], None],
    output: str,
    progress: str,
    available_now: bool,
) -> StreamingQuery:
    """Call ``process_batch(change, batch)`` per micro-batch. Replays reuse the ``change`` id."""
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(f"{BATCH_PREFIX}{batch_id}", batch)
    )
    return start(stream.sparkSession, writer, output, progress, available_now)


def start_stateful_append(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: StoredTable,
    progress: str,
    available_now: bool,
) -> StreamingQuery:
    """Append ``transform(batch)`` to a table exactly once per micro-batch of a stateful stream."""

    def append_batch(change: str, batch: DataFrame) -> None:
        if table.has(change):
            # The batch is already committed, but it must still be executed to advance the state.
            batch.write.format("noop").mode("append").save()
        else:
            table.commit(change, transform(batch))

    return start_foreach_batch(
        stream, append_batch, table.path, progress, available_now
    )
