"""Queries that write a table to the shared directory, update it, and return its contents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casetide.jobs.stores import CorrectedCountsStore, StatisticsStore
from casetide.operators import corrections, timeliness
from casetide.operators.timeliness import received_date
from casetide.operators.windows import window_statistics
from casetide.plans import sql
from casetide.sources.tables import case_reports, report_corrections, write_table
from casetide.workspace import new_scratch_path


def _stored_and_recomputed_ctes(cutoff_date: str) -> str:
    return f"""{sql.DAILY_CTES}, early AS (
        SELECT municipality, report_date, {sql.MEASURE_TOTALS} FROM reports
        WHERE received_at < DATE '{cutoff_date}' GROUP BY ALL
    ), stored AS ({sql.windows("early")}), recomputed AS ({sql.windows()})"""


def incremental_stats_upsert(
    spark: SparkSession, tables_dir: str, cutoff_date: date = date(2020, 10, 1)
) -> DataFrame:
    """Upsert reports received since the cutoff into earlier statistics, with each row's outcome."""
    reports = case_reports(spark, tables_dir)
    store = StatisticsStore(spark, new_scratch_path(spark, "statistics"))
    store.upsert("start", reports.filter(received_date() < cutoff_date))
    store.upsert("increment", reports.filter(received_date() >= cutoff_date))
    return store.windows.read_with_outcome("increment")


INCREMENTAL_STATS_UPSERT_SQL = f"""
WITH {_stored_and_recomputed_ctes("2020-10-01")}
SELECT recomputed.*,
       CASE WHEN stored.n_days IS NULL THEN 'inserted' WHEN stored <> recomputed THEN 'updated'
            ELSE 'kept' END AS outcome
FROM recomputed LEFT JOIN stored
    ON (stored.municipality, stored.window_date) = (recomputed.municipality, recomputed.window_date)
"""


def backfill_window_range(
    spark: SparkSession,
    tables_dir: str,
    start_date: date = date(2020, 7, 1),
    end_date: date = date(2020, 7, 31),
) -> DataFrame:
    """Store the statistics as of ``end_date``, then backfill the date range from all reports."""
    reports = case_reports(spark, tables_dir)
    store = StatisticsStore(spark, new_scratch_path(spark, "statistics"))
    store.upsert("start", reports.filter(received_date() <= end_date))
    store.backfill("backfill", reports, start_date, end_date)
    return store.windows.read()


BACKFILL_WINDOW_RANGE_SQL = f"""
WITH {_stored_and_recomputed_ctes("2020-08-01")}
SELECT * FROM stored WHERE window_date NOT BETWEEN '2020-07-01' AND '2020-07-31'
UNION ALL SELECT * FROM recomputed WHERE window_date BETWEEN '2020-07-01' AND '2020-07-31'
"""


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all restatements and withdrawals into the stored daily counts and return the result."""
    store = CorrectedCountsStore(spark, new_scratch_path(spark, "corrected-counts"))
    store.load(case_reports(spark, tables_dir))
    store.correct("corrections", report_corrections(spark, tables_dir))
    return store.read()


CORRECTIONS_CTES = f"""{sql.DAILY_CTES}, winners AS (
    SELECT *
    FROM (SELECT * REPLACE (coalesce(municipality, '') AS municipality) FROM report_corrections)
    QUALIFY row_number() OVER (
        PARTITION BY municipality, report_date, report_type
        ORDER BY issued_at DESC, correction_id DESC
    ) = 1
), cells AS (
    SELECT municipality, report_date, report_type, number
    FROM reports ANTI JOIN winners USING (municipality, report_date, report_type)
    UNION ALL SELECT municipality, report_date, report_type, number FROM winners WHERE NOT withdrawn
), corrected_daily AS (SELECT municipality, report_date, {sql.MEASURE_TOTALS} FROM cells GROUP BY ALL)"""

APPLY_CORRECTIONS_SQL = f"""
WITH {CORRECTIONS_CTES}
SELECT *, EXISTS (
    FROM winners w WHERE w.municipality = d.municipality AND w.report_date = d.report_date
) AS corrected
FROM corrected_daily d
"""


def restated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the published case statistics that corrections add, change or remove, for an erratum."""
    return corrections.restated_windows(
        case_reports(spark, tables_dir), report_corrections(spark, tables_dir)
    )


RESTATED_WINDOWS_SQL = f"""
WITH {CORRECTIONS_CTES}, o AS ({sql.windows()}), n AS ({sql.windows("corrected_daily")})
SELECT municipality, window_date,
       CASE WHEN o.cases IS NULL THEN 'added' WHEN n.cases IS NULL THEN 'removed'
            ELSE 'changed' END AS outcome,
       o.cases AS old_cases, o.cases_avg AS old_avg, o.cases_stddev AS old_stddev,
       n.cases AS new_cases, n.cases_avg AS new_avg, n.cases_stddev AS new_stddev
FROM o FULL JOIN n USING (municipality, window_date)
WHERE [o.cases, o.cases_avg, o.cases_stddev] IS DISTINCT FROM [n.cases, n.cases_avg, n.cases_stddev]
"""


def daily_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of the daily counts, so any past report can be reproduced."""
    history = timeliness.daily_count_history(case_reports(spark, tables_dir))
    return write_table(history, new_scratch_path(spark, "count-history"))


DAILY_COUNT_HISTORY_SQL = f"""
WITH {sql.REPORTS_CTE}, arrivals AS (
    SELECT DISTINCT municipality, report_date, received_at::DATE AS valid_from FROM reports
), states AS (
    SELECT municipality, report_date, valid_from, {sql.MEASURE_TOTALS}
    FROM arrivals JOIN reports USING (municipality, report_date)
    WHERE received_at::DATE <= valid_from GROUP BY ALL
), versions AS (
    SELECT * FROM states
    QUALIFY [hospital_admissions, cases, deaths] IS DISTINCT FROM
        lag([hospital_admissions, cases, deaths])
        OVER (PARTITION BY municipality, report_date ORDER BY valid_from)
)
SELECT municipality, report_date, valid_from,
       lead(valid_from) OVER (PARTITION BY municipality, report_date ORDER BY valid_from)
           AS valid_to,
       hospital_admissions, cases, deaths
FROM versions
"""


def statistics_as_known(
    spark: SparkSession, tables_dir: str, as_of_date: date = date(2020, 10, 15)
) -> DataFrame:
    """Compute point-in-time window statistics at the end of ``as_of_date`` from stored history."""
    history = daily_count_history(spark, tables_dir)
    return window_statistics(timeliness.daily_counts_as_of(history, as_of_date))


STATISTICS_AS_KNOWN_SQL = (
    f"WITH {_stored_and_recomputed_ctes('2020-10-16')} SELECT * FROM stored"
)
