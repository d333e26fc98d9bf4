"""Read the files in an inbox directory and its subdirectories as deliveries.

``file_id`` is a hash of the file's path and ``received_at`` is its modification time in UTC. To
resend a file, put it in another subdirectory under the same name.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions.dates import epoch_ms_to_ntz
from casetide.workspace import resolve_hadoop_path

WHOLE_FILE_OPTIONS = {"wholetext": True, "recursiveFileLookup": True}


def read_inbox(spark: SparkSession, path: str) -> DataFrame:
    """Read all files currently in the inbox, including empty ones."""
    non_empty_files = _to_deliveries(
        _select_file_metadata(spark.read.text(path, **WHOLE_FILE_OPTIONS))
    )
    return non_empty_files.unionByName(list_empty_files(spark, path))


def read_inbox_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream files as they arrive. An empty file triggers a micro-batch but yields no row."""
    return _to_deliveries(
        _select_file_metadata(spark.readStream.text(path, **WHOLE_FILE_OPTIONS))
    )


def list_batch_files(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> DataFrame:
    """List the files in a ``read_inbox_stream`` batch, including empty ones, without their text.

    Reads the file source log in the checkpoint to avoid listing the inbox again. The log is
    compacted every few batches, and a compacted entry also contains all earlier batches.
    """
    log_path = f"{checkpoint_dir}/sources/0/{{{batch_id},{batch_id}.compact}}"
    log_entries = spark.read.json(log_path, "path string, timestamp long, batchId long")
    batch_entries = log_entries.filter(F.col("batchId") == batch_id)
    return _to_deliveries(
        batch_entries.selectExpr(
            "path as uri", "timestamp as modified_ms", "'' as value"
        )
    )


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """List the zero-byte files left by failed transfers, which Spark lists but does not scan."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    listed = spark.createDataFrame([(uri,) for uri in files.inputFiles()], "uri string")
    scanned = files.select("_metadata.file_path")
    skipped = listed.join(
        scanned, _normalize_uri("uri") == _normalize_uri("file_path"), "left_anti"
    )
    rows = []
    for (uri,) in skipped.collect():
        file_system, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
        rows.append(
            (uri, file_system.getFileStatus(hadoop_path).getModificationTime(), "")
        )
    return _to_deliveries(
        spark.createDataFrame(rows, "uri string, modified_ms long, value string")
    )


def _select_file_metadata(files: DataFrame) -> DataFrame:
    modified_ms = F.unix_millis("_metadata.file_modification_time").alias("modified_ms")
    return files.select(F.col("_metadata.file_path").alias("uri"), modified_ms, "value")


def _to_deliveries(files: DataFrame) -> DataFrame:
    return files.select(
        F.xxhash64(_normalize_uri("uri")).alias("file_id"),
        F.expr("url_decode(replace(substring_index(uri, '/', -1), '+', '%2B'))").alias(
            "file_name"
        ),
        epoch_ms_to_ntz(F.col("modified_ms")).alias("received_at"),
        F.col("value").alias("csv_text"),
    )


def _normalize_uri(uri: str) -> Column:
    """Normalize a URI so that ``file:///a`` and ``file:/a`` compare equal."""
    return F.regexp_replace(uri, ":/+", ":/")
