"""Queries that format the published CSV files and write them to the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from casetide.functions.dates import format_published_date
from casetide.jobs.report import export_daily_counts, export_statistics
from casetide.operators.windows import compute_window_statistics
from casetide.plans import sql
from casetide.plans.windows import WINDOW_STATISTICS_SQL
from casetide.sources.published import STATISTICS_HEADERS, format_statistics_csv
from casetide.sources.tables import case_reports
from casetide.workspace import new_scratch_path


def format_report_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each distinct municipality and report date with its published date string."""
    report_dates = (
        case_reports(spark, tables_dir).select("municipality", "report_date").distinct()
    )
    return report_dates.withColumn("date_text", format_published_date("report_date"))


FORMAT_REPORT_DATES_SQL = f"""
WITH {sql.DAILY_CTES}
SELECT municipality, report_date, {sql.published_date("report_date")} AS date_text FROM daily
"""


def report_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the formatted rows of the statistics CSV without writing the file."""
    return format_statistics_csv(
        compute_window_statistics(case_reports(spark, tables_dir))
    )


def stats_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the 12-column statistics CSV from the stored reports, and return its rows."""
    return export_statistics(
        case_reports(spark, tables_dir), new_scratch_path(spark, "statistics-csv")
    )


PUBLISHED_STATISTICS_SQL = f"""
SELECT {", ".join(f'{column} AS "{header}"' for column, header in STATISTICS_HEADERS.items())}
FROM (SELECT *, {sql.published_date("date")} AS date_text FROM ({WINDOW_STATISTICS_SQL}))
"""


def daily_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the 6-column daily CSV from the stored reports, and return its rows."""
    return export_daily_counts(
        case_reports(spark, tables_dir), new_scratch_path(spark, "daily-csv")
    )


PUBLISHED_DAILY_COUNTS_SQL = f"""
WITH {sql.DAILY_CTES}
SELECT {sql.published_date("report_date")} AS "Date", municipality AS "Municipality",
       province AS "Province", hospital_admissions AS "HospitalAdmissions", cases AS "Cases",
       deaths AS "Deaths"
FROM daily
"""
