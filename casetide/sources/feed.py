"""Strict CSV readers for the report feed. A missing column or an invalid value fails the job."""

import re
from collections.abc import Mapping, Sequence
from urllib import parse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from casetide.definitions import CODE_COLUMN, CODE_HEADER, FEED_HEADERS, REPORT_SCHEMA
from casetide.functions.cells import (
    BYTE_ORDER_MARK,
    FIRST_ERROR_SQL,
    CELL_CAST_EXPRS,
    parse_header,
    is_optional_count,
    split_cells,
    unquote,
)
from casetide.functions.dates import epoch_ms_to_ntz
from casetide.partitioning import TASK_ROWS, broadcast_if_small, estimate_row_count
from casetide.workspace import checkpoint

# Validate each file's header against the schema, and each line's field count against the header.
# Spark only checks the field count when it parses all columns, so column pruning is disabled.
STRICT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
    "columnPruning": False,
    "recursiveFileLookup": True,
}
GLOB_CHAR_PATTERN = re.compile(r"[*?{}\[\]\\]")
# Matches one CSV record, allowing line breaks inside quoted fields.
RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|")++'
MULTILINE_RECORDS_EXPR = f"regexp_extract_all(value, r'{RECORD_PATTERN}', 0)"
FILE_METADATA_COLUMNS = [
    "_metadata.file_path as file",
    "_metadata.file_modification_time as _modified",
]
MAPPED_HEADERS = [*FEED_HEADERS.values(), CODE_HEADER]
# Files up to this size are read as a single row, avoiding a join between lines and headers.
WHOLE_FILE_BYTES = 2**20
TASKS_PER_CORE = 3


def read_feed(
    spark: SparkSession, path: str, multiline: bool = False, same_layout: bool = False
) -> DataFrame:
    """Read typed reports from a CSV file, directory or glob, using each file's own header.

    Header detection takes an extra scan. ``same_layout`` skips it and fails on any header that
    differs from the first file's. ``multiline`` allows line breaks inside quoted names, but
    prevents splitting a file across tasks. Empty files yield no reports.
    """
    return parse_feed(_read_raw_fields(spark, path, multiline, same_layout))


def read_feed_as_table(
    spark: SparkSession, path: str, multiline: bool = False, same_layout: bool = False
) -> DataFrame:
    """Read the feed like ``read_feed``, but with the full ``case_reports`` schema.

    ``received_at`` is the file's modification time. The municipality code is null if the field is
    empty or the column is missing; any other non-integer value fails the job.
    """
    raw_fields = _read_raw_fields(spark, path, multiline, same_layout)
    if CODE_HEADER not in raw_fields.columns:
        raw_fields = raw_fields.withColumn(CODE_HEADER, F.lit(""))
    code = F.col(CODE_HEADER)
    is_valid_code = F.expr(is_optional_count(CODE_HEADER, "bigint"))
    validated = _assert_rows(
        raw_fields, is_valid_code, F.format_string("bad code in feed row: %s", code)
    )
    extra_columns = {
        CODE_COLUMN: F.nullif(code, F.lit("")).try_cast("bigint"),
        "received_at": epoch_ms_to_ntz(F.unix_millis("_modified")),
    }
    return parse_feed(validated, extra_columns).to(StructType.fromDDL(REPORT_SCHEMA))


def read_feed_stream(
    spark: SparkSession,
    path: str,
    header: Sequence[str] = tuple(FEED_HEADERS.values()),
    multiline: bool = False,
) -> DataFrame:
    """Stream typed reports from a directory of CSV files that all have the given header."""
    schema = StructType([StructField(name, StringType()) for name in header])
    reader = spark.readStream.schema(schema).options(
        **STRICT_CSV_OPTIONS, multiLine=multiline
    )
    return parse_feed(reader.csv(path))


def parse_feed(
    raw_fields: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Validate and cast string columns named by their feed headers, and add ``extra_columns``."""
    missing = [
        header for header in FEED_HEADERS.values() if header not in raw_fields.columns
    ]
    if missing:
        raise ValueError(f"the feed has no column {', '.join(missing)}")
    extra_columns = extra_columns or {}
    columns = {name: F.col(header) for name, header in FEED_HEADERS.items()} | dict(
        extra_columns
    )
    renamed = raw_fields.select(
        [column.alias(name) for name, column in columns.items()]
    )
    first_error = F.expr(FIRST_ERROR_SQL)
    row_text = F.array_join(F.array(*FEED_HEADERS), ",", "")
    message = F.format_string("bad %s in feed row: %s", first_error, row_text)
    return _assert_rows(renamed, first_error.isNull(), message).selectExpr(
        *CELL_CAST_EXPRS, *extra_columns
    )


def _assert_rows(rows: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Assert ``condition`` on every row, using a filter so column pruning can't drop the check."""
    return rows.filter(F.assert_true(condition, message).isNull())


def _read_raw_fields(
    spark: SparkSession, path: str, multiline: bool, same_layout: bool
) -> DataFrame:
    """Read fields as strings named by header, plus the file modification time as ``_modified``."""
    if not same_layout:
        files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        max_partition_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        is_large = F.col("_metadata.file_size") > min(
            WHOLE_FILE_BYTES, max_partition_bytes
        )
        small_files = _with_file_headers(files.filter(~is_large))
        large_files = files.filter(is_large)
        headers = small_files.select("file", "header_line", "n_headers", "header")
        if has_large_files := large_files.rdd.getNumPartitions() > 0:
            lines = _split_records(
                spark.read.text(path, recursiveFileLookup=True).filter(is_large)
            )
            large_headers = _find_file_headers(lines)
            headers = headers.unionByName(large_headers)
        has_single_layout, invalid_file = headers.agg(
            F.min("header") == F.max("header"),
            F.min(F.expr("if(n_headers != 1, file, null)")),
        ).first()
        if invalid_file:
            # Re-read the file on its own so that the error names any missing columns.
            escaped_path = GLOB_CHAR_PATTERN.sub(
                r"\\\g<0>", parse.unquote(invalid_file)
            )
            read_feed(spark, escaped_path, same_layout=True)
            raise ValueError(f"{invalid_file} repeats its header")
        if not has_single_layout:
            records = _records_with_layout(small_files, multiline)
            if has_large_files:
                layouts = broadcast_if_small(
                    _parse_header_layouts(checkpoint(large_headers), "file")
                )
                large_records = (
                    _split_records(large_files, multiline) if multiline else lines
                )
                records = records.unionByName(
                    large_records.join(layouts, "file").drop("file")
                )
            return _extract_fields_by_header(records)
    raw_fields = spark.read.options(**STRICT_CSV_OPTIONS, multiLine=multiline).csv(path)
    return raw_fields.withColumn("_modified", F.col("_metadata.file_modification_time"))


def _split_records(raw_text: DataFrame, multiline: bool = False) -> DataFrame:
    """Return each non-blank ``line`` with its ``file``. ``multiline`` expects whole-file rows."""
    line_expr = f"explode({MULTILINE_RECORDS_EXPR})" if multiline else "value"
    return raw_text.selectExpr(*FILE_METADATA_COLUMNS, f"{line_expr} as line").filter(
        "trim(line) != ''"
    )


def _is_header(line: str) -> str:
    """Build a SQL predicate that checks whether a line contains all feed column names."""
    quoted_headers = ", ".join(map(repr, FEED_HEADERS.values()))
    return f"""contains({line}, '{FEED_HEADERS["number_cumulative"]}')
        and size(array_except(array({quoted_headers}), {parse_header(line)})) = 0"""


def _find_file_headers(lines: DataFrame) -> DataFrame:
    """Return the number of header lines and the raw and parsed header for each ``file``."""
    return (
        lines.groupBy(
            "file", F.expr(f"if({_is_header('line')}, line, null) as header_line")
        )
        .agg(F.count("*").alias("n_lines"))
        .groupBy("file")
        .agg(
            F.max("header_line").alias("header_line"),
            F.expr("sum(nvl2(header_line, n_lines, 0)) as n_headers"),
        )
        .withColumn("header", F.expr(parse_header("header_line")))
    )


def _with_file_headers(files: DataFrame) -> DataFrame:
    """Add ``lines`` and the ``_find_file_headers`` columns, which are null for a blank file.

    Spark reads only a few dozen files per task, however small they are, and orders them by size.
    The files are therefore repartitioned evenly into fewer tasks before being split into lines.
    """
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(TASKS_PER_CORE * n_cores, estimate_row_count(files) // TASK_ROWS)
    n_headers_expr = (
        "if(exists(lines, line -> trim(line) != ''), size(header_lines), null)"
    )
    return (
        files.selectExpr(
            *FILE_METADATA_COLUMNS,
            f"regexp_replace(value, r'{BYTE_ORDER_MARK}', '') as value",
        )
        .repartition(n_partitions, "file")
        .withColumn("lines", F.expr(r"split(replace(value, '\r', '\n'), '\n')"))
        .withColumn(
            "header_lines", F.expr(f"filter(lines, line -> {_is_header('line')})")
        )
        .selectExpr(
            "*",
            "array_max(header_lines) as header_line",
            f"{n_headers_expr} as n_headers",
        )
        .withColumn("header", F.expr(parse_header("header_line")))
    )


def _parse_header_layouts(headers: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return each header's text, its ``width`` and each mapped column's index under its name."""
    position_exprs = [
        f"int(array_position(header, '{name}') - 1) as {name}"
        for name in MAPPED_HEADERS
    ]
    return headers.selectExpr(
        *passthrough_columns, "header_line", "size(header) as width", *position_exprs
    )


def _records_with_layout(files: DataFrame, multiline: bool) -> DataFrame:
    """Explode ``_with_file_headers`` output into non-blank lines, each with its file's layout."""
    records_expr = f"{MULTILINE_RECORDS_EXPR if multiline else 'lines'} as records"
    return (
        _parse_header_layouts(files, "_modified", records_expr)
        .withColumn("line", F.explode_outer("records"))
        .filter("trim(line) != ''")
        .drop("records")
    )


def _extract_fields_by_header(records: DataFrame) -> DataFrame:
    """Extract each line's fields using the column positions from its file's header."""
    width_error_expr = "raise_error('bad cells in feed row: ' || line)"
    field_exprs = [
        f"{unquote(f'get(cells, {name})')} as {name}" for name in MAPPED_HEADERS
    ]
    return (
        records.filter("line is distinct from header_line")
        # Use a generator so each line is split once and no check is pushed down onto header lines.
        .withColumn("cells", F.expr(f"explode(array({split_cells('line')}))"))
        .filter(f"if(size(cells) = width, true, {width_error_expr})")
        .selectExpr("_modified", *field_exprs)
    )
