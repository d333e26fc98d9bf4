"""Read and write the published CSVs: the 12-column statistics and the 6-column daily counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.definitions import MEASURES, STATISTIC_COLUMNS
from casetide.functions.cells import name_or_empty
from casetide.functions.dates import (
    parse_chart_date,
    format_published_date,
    parse_report_date,
)
from casetide.sources.feed import STRICT_CSV_OPTIONS

# Maps each column to its header in the statistics CSV, in file order.
STATISTICS_HEADERS = {
    "date_text": "Date",
    "municipality": "Municipality",
    "province": "Province",
    "hospital_admissions": "HospitalAdmissions",
    "hospital_admissions_avg": "HospitalAdmissionsAvg",
    "hospital_admissions_stddev": "HospitalAdmissionsStdDev",
    "cases": "Cases",
    "cases_avg": "CasesAvg",
    "cases_stddev": "CasesStdDev",
    "deaths": "Deaths",
    "deaths_avg": "DeathsAvg",
    "deaths_stddev": "DeathsStdDev",
}
TEXT_COLUMNS = ("date_text", "municipality", "province")
DAILY_HEADERS = {
    column: STATISTICS_HEADERS[column] for column in (*TEXT_COLUMNS, *MEASURES)
}

# Spark's defaults would trim names, escape with a backslash and quote empty fields.
VERBATIM_CSV = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def with_headers(rows: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``headers`` in file order and rename them to their CSV headers."""
    return rows.select(
        [F.col(column).alias(header) for column, header in headers.items()]
    )


def format_statistics_csv(statistics: DataFrame) -> DataFrame:
    """Format window statistics as rows of the statistics CSV, which omits the window date."""
    with_date_text = statistics.withColumn("date_text", format_published_date("date"))
    return with_headers(with_date_text, STATISTICS_HEADERS)


def format_daily_csv(daily_counts: DataFrame) -> DataFrame:
    """Format daily counts as rows of the daily CSV."""
    return with_headers(
        daily_counts.withColumn("date_text", format_published_date("report_date")),
        DAILY_HEADERS,
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files, each with a header, to a new directory. Fails if the path exists."""
    rows.write.options(**VERBATIM_CSV).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str] = STATISTICS_HEADERS,
    multiline: bool = False,
) -> DataFrame:
    """Read a published CSV with its headers as column names, typed counts and null empty names."""
    schema = ", ".join(
        f"{header} {'string' if column in TEXT_COLUMNS else 'bigint'}"
        for column, header in headers.items()
    )
    return (
        spark.read.schema(schema)
        .options(**STRICT_CSV_OPTIONS, multiLine=multiline)
        .csv(path)
    )


def read_exports(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a statistics CSV using the column names of the ``stats_exports`` table."""
    return read_csv(spark, path, multiline=multiline).toDF(*STATISTICS_HEADERS)


def read_statistics(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a statistics CSV and parse it with ``parse_exported_statistics``."""
    return parse_exported_statistics(read_exports(spark, path, multiline))


def parse_exported_statistics(exports: DataFrame) -> DataFrame:
    """Parse exported statistics, deriving two date columns from ``date_text``.

    ``report_date`` is the day the counts apply to. ``chart_date`` is the date at the start of the
    text, which is one day earlier and is used for plotting.
    """
    date_text = F.col("date_text")
    return exports.select(
        parse_report_date(date_text).alias("report_date"),
        parse_chart_date(date_text).alias("chart_date"),
        name_or_empty("municipality"),
        name_or_empty("province"),
        *[F.col(column).cast("bigint") for column in STATISTIC_COLUMNS],
    )
