"""Queries on the delivered feed files. Output tables are written to the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from casetide.jobs import inbox
from casetide.operators import resends
from casetide.plans import sql
from casetide.sources.tables import feed_files
from casetide.workspace import new_scratch_path


def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the deliveries in which every line is valid, and return their typed rows."""
    return inbox.ingest(
        feed_files(spark, tables_dir), new_scratch_path(spark, "ingest")
    )


FEED_INGEST_SQL = f"""
WITH {sql.validated_lines_ctes()}
SELECT file_id, try_cast(report_date AS DATE) AS report_date, municipality, province,
       CASE report_type WHEN 'Totaal' THEN 'positive_tests' WHEN 'Overleden' THEN 'deaths'
            ELSE 'hospital_admissions' END AS measure,
       try_cast(number AS INT) AS number, try_cast(number_cumulative AS INT) AS number_cumulative
FROM checked QUALIFY count(reason) OVER (PARTITION BY file_id) = 0
"""


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unreadable deliveries and invalid lines, with line number and rejection reason."""
    quarantined = inbox.quarantine(
        feed_files(spark, tables_dir), new_scratch_path(spark, "quarantine")
    )
    return quarantined.drop("file_name")


FEED_QUARANTINE_SQL = f"""
WITH {sql.validated_lines_ctes()}
SELECT file_id, line_no, reason, line FROM checked WHERE reason IS NOT NULL
UNION ALL SELECT file_id, 1, 'header', NULL FROM files WHERE NOT readable
"""


def delivered_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute window statistics from the valid lines in the latest delivery of each file."""
    return inbox.inbox_report(
        feed_files(spark, tables_dir), new_scratch_path(spark, "inbox-report")
    )


DELIVERED_FILES_REPORT_SQL = f"""
WITH latest AS (
    SELECT * FROM feed_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1
), {sql.validated_lines_ctes("latest")}, reports AS (
    SELECT municipality, try_cast(report_date AS DATE) AS report_date, report_type,
           try_cast(number AS INT) AS number
    FROM checked WHERE reason IS NULL
), daily AS (SELECT municipality, report_date, {sql.MEASURE_TOTALS} FROM reports GROUP BY ALL)
{sql.windows()}
"""


def resent_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diff each resent file's totals against the previous delivery, for review before replacing it."""
    return resends.diff_resent_files(feed_files(spark, tables_dir))


RESENT_FILE_CHANGES_SQL = f"""
WITH resent AS (
    SELECT *, row_number() OVER (name ORDER BY received_at DESC, file_id DESC) AS age
    FROM feed_files WINDOW name AS (PARTITION BY file_name) QUALIFY count(*) OVER name > 1
), {sql.validated_lines_ctes("resent")}
SELECT file_name, municipality, try_cast(report_date AS DATE) AS report_date, report_type,
       (sum(coalesce(try_cast(number AS INT), 0)) FILTER (age = 2))::BIGINT AS old_total,
       (sum(coalesce(try_cast(number AS INT), 0)) FILTER (age = 1))::BIGINT AS new_total
FROM checked JOIN resent USING (file_id) WHERE reason IS NULL
GROUP BY ALL HAVING old_total IS DISTINCT FROM new_total
"""
