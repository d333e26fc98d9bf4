"""Parse and validate delivered CSV files of any layout without failing on malformed lines.

A delivery is a row with ``file_id``, ``file_name``, ``received_at`` and the full ``csv_text``.
Each header is parsed once and its column positions are attached to every line, avoiding a join.
The text is scanned once and repartitioned in chunks, so very large files don't cause task skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.definitions import FEED_HEADERS
from casetide.functions.cells import (
    FIRST_ERROR_SQL,
    CELL_CAST_EXPRS,
    parse_header,
    split_cells,
    unquote,
)
from casetide.functions.measures import measure_name
from casetide.partitioning import broadcast_if_small

LINE_END_PATTERN = r"\r?\n"
FILE_COLUMNS = ["file_id", "file_name"]
# Maps each report column to the column that holds its index in the file's header.
POSITION_COLUMNS = {name: f"{name}_at" for name in FEED_HEADERS}
LAYOUT_COLUMNS = [*FILE_COLUMNS, "width", *POSITION_COLUMNS.values()]
LINES_PER_CHUNK = 5_000
LEDGER_SCHEMA = (
    "file_id bigint, file_name string, verdict string, n_lines bigint, n_invalid bigint"
)
TYPED_REPORT_SCHEMA = (
    "file_id bigint, report_date date, municipality string, province string, measure string, "
    "number int, number_cumulative int"
)


def get_latest_file_ids(deliveries: DataFrame) -> DataFrame:
    """Return the last received ``file_id`` per ``file_name``, breaking ties by highest ID."""
    latest_file_id = F.max(F.struct("received_at", "file_id"))["file_id"]
    return deliveries.groupBy("file_name").agg(latest_file_id.alias("file_id"))


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by file name, keeping the latest."""
    latest_ids = broadcast_if_small(get_latest_file_ids(deliveries).select("file_id"))
    return deliveries.join(latest_ids, "file_id", "left_semi")


def validate_lines(deliveries: DataFrame) -> DataFrame:
    """Validate each file's header and non-empty lines, setting ``reason`` on invalid ones.

    Valid data lines have a null ``reason`` and the typed report columns. Invalid lines keep their
    raw text in ``line``. An unreadable file yields only line 1, with reason ``header`` and no text.
    """
    error_expr = f"""
        case when line is null then 'header'
             when line_no = 1 then null
             when not complete then 'cells'
             else {FIRST_ERROR_SQL}
        end
    """
    # Emit the reason from a generator to block predicate pushdown. Otherwise a filter on it would
    # be pushed below the projections, where each of its checks would split the line again.
    return (
        _parse_lines(deliveries)
        .withColumn("fault", F.expr(error_expr))
        .withColumn("reason", F.expr("explode(array(fault))"))
        .selectExpr(
            *FILE_COLUMNS,
            "line_no",
            "reason",
            "nvl2(reason, line, null) as line",
            *CELL_CAST_EXPRS,
        )
    )


def get_invalid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the unreadable files and invalid lines from the output of ``validate_lines``."""
    return validated_lines.filter(F.col("reason").isNotNull()).select(
        *FILE_COLUMNS, "line_no", "reason", "line"
    )


def get_valid_reports(validated_lines: DataFrame) -> DataFrame:
    """Return the valid data lines from the output of ``validate_lines`` as reports."""
    valid_lines = validated_lines.filter(
        (F.col("line_no") > 1) & F.col("reason").isNull()
    )
    return valid_lines.select("file_id", *FEED_HEADERS)


def compute_file_verdicts(validated_lines: DataFrame) -> DataFrame:
    """Classify each file as ``accepted``, ``refused`` or ``unreadable``, with its line counts."""
    line_counts = validated_lines.groupBy(*FILE_COLUMNS).agg(
        (F.count("*") - 1).alias("n_lines"), F.count("reason").alias("n_invalid")
    )
    # n_lines excludes the header, so n_invalid exceeds it only when the header is invalid.
    is_readable = F.col("n_invalid") <= F.col("n_lines")
    verdict = (
        F.when(~is_readable, "unreadable")
        .when(F.col("n_invalid") > 0, "refused")
        .otherwise("accepted")
    )
    return line_counts.select(
        *FILE_COLUMNS,
        verdict.alias("verdict"),
        *[
            F.when(is_readable, F.col(name)).alias(name)
            for name in ("n_lines", "n_invalid")
        ],
    )


def get_accepted_reports(validated_lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the valid reports, excluding files that ``verdicts`` rejects."""
    rejected_files = verdicts.filter(F.col("verdict") != "accepted")
    return (
        get_valid_reports(validated_lines)
        .join(rejected_files, "file_id", "left_anti")
        .withColumn("report_type", measure_name())
        .withColumnRenamed("report_type", "measure")
    )


def _parse_lines(deliveries: DataFrame) -> DataFrame:
    """Explode files into numbered lines and extract the six raw feed fields by header position."""
    return (
        _pieces(_parse_files(deliveries))
        .selectExpr(*LAYOUT_COLUMNS, "piece", "posexplode_outer(lines) as (at, line)")
        .filter("line is distinct from ''")
        .withColumn("cells", F.expr(split_cells("line")))
        .selectExpr(
            *FILE_COLUMNS,
            f"coalesce(piece * {LINES_PER_CHUNK} + at, 0) + 1L as line_no",
            "line",
            "size(cells) = width as complete",
            *[
                f"get(cells, {position}) as {name}"
                for name, position in POSITION_COLUMNS.items()
            ],
        )
        .withColumns({name: F.expr(unquote(name)) for name in FEED_HEADERS})
    )


def _pieces(files: DataFrame) -> DataFrame:
    """Split files into numbered chunks (usually one per file) and rebalance them across tasks."""
    starts_expr = f"sequence(1, array_size(lines), {LINES_PER_CHUNK})"
    slices_expr = (
        f"transform({starts_expr}, start -> slice(lines, start, {LINES_PER_CHUNK}))"
    )
    chunks = files.selectExpr(
        *LAYOUT_COLUMNS, f"posexplode_outer({slices_expr}) as (piece, lines)"
    )
    return chunks.hint("rebalance", "file_id", "piece")


def _parse_files(deliveries: DataFrame) -> DataFrame:
    """Return each file's ``LAYOUT_COLUMNS`` and ``lines`` (null if a feed column is missing)."""
    position_exprs = [
        f"int(array_position(header, '{FEED_HEADERS[name]}') - 1) as {position}"
        for name, position in POSITION_COLUMNS.items()
    ]
    is_readable = f"least({', '.join(POSITION_COLUMNS.values())}) >= 0"
    return (
        deliveries.selectExpr(
            *FILE_COLUMNS, f"split(csv_text, r'{LINE_END_PATTERN}') as lines"
        )
        .withColumn("header", F.expr(parse_header("get(lines, 0)")))
        .selectExpr("*", "size(header) as width", *position_exprs)
        .selectExpr(*LAYOUT_COLUMNS, f"if({is_readable}, lines, null) as lines")
    )
