"""Streaming inbox ingestion: validate each file, load the valid ones and log all in a ledger."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casetide.sources.deliveries import (
    LEDGER_SCHEMA,
    TYPED_REPORT_SCHEMA,
    get_accepted_reports,
    validate_lines,
    compute_file_verdicts,
)
from casetide.sources.inbox import list_batch_files, read_inbox_stream
from casetide.sources.stored import StoredTable
from casetide.streaming.runner import BATCH_PREFIX, start_foreach_batch
from casetide.workspace import cached


def start_feed_ledger(
    deliveries: DataFrame, output: str, progress: str, available_now: bool = False
) -> StreamingQuery:
    """Record each file's validation verdict and append the rows of accepted files exactly once.

    Rows are loaded according to the committed verdicts. If the job fails between the two table
    commits, it replays that batch on restart and loads the missing rows, restoring consistency.
    """
    return start_foreach_batch(
        deliveries, partial(_load_batch, output), output, progress, available_now
    )


def start_inbox_ledger(
    spark: SparkSession,
    inbox: str,
    output: str,
    progress: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Like ``start_feed_ledger``, but for files arriving in a folder, including zero-byte files."""

    def process_batch(change: str, batch: DataFrame) -> None:
        arrived = list_batch_files(
            spark, progress, int(change.removeprefix(BATCH_PREFIX))
        )
        _load_batch(output, change, batch, arrived)

    return start_foreach_batch(
        read_inbox_stream(spark, inbox), process_batch, output, progress, available_now
    )


def read_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Return the validation verdict of every file processed so far."""
    return _ledger_table(spark, output).read()


def read_loaded_reports(spark: SparkSession, output: str) -> DataFrame:
    """Return the typed rows of all files accepted so far."""
    return _reports_table(spark, output).read()


def _load_batch(
    output: str, change: str, batch: DataFrame, arrived: DataFrame | None = None
) -> None:
    """Validate and load a micro-batch. Files listed only in ``arrived`` are treated as empty."""
    ledger = _ledger_table(batch.sparkSession, output)
    reports = _reports_table(batch.sparkSession, output)
    with cached(validate_lines(batch)) as validated_lines:
        verdicts = compute_file_verdicts(validated_lines)
        if arrived is not None:
            empty_files = arrived.join(verdicts, "file_id", "left_anti")
            verdicts = verdicts.unionByName(
                compute_file_verdicts(validate_lines(empty_files))
            )
        ledger.commit(change, verdicts)
        reports.commit(
            change, get_accepted_reports(validated_lines, ledger.read_change(change))
        )


def _ledger_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/ledger", LEDGER_SCHEMA)


def _reports_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/reports", TYPED_REPORT_SCHEMA)
