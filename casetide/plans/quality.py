"""Queries that run data quality checks on the feed and repair it."""

from pyspark.sql import DataFrame, SparkSession

from casetide.operators import names, quality, repairs
from casetide.plans import sql
from casetide.sources.tables import case_reports, municipalities


def cumulative_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the dates on which the feed's cumulative totals do not match its daily counts."""
    return quality.cumulative_reconciliation(case_reports(spark, tables_dir))


CUMULATIVE_RECONCILIATION_SQL = f"""
WITH {sql.REPORTS_CTE}, stated AS (
    SELECT municipality, province, report_type, report_date,
           max(number_cumulative)::BIGINT AS stated_total
    FROM reports GROUP BY ALL HAVING stated_total IS NOT NULL
), checked AS (
    SELECT *, lag(report_date) OVER series AS previous_date, lag(stated_total) OVER series AS base
    FROM stated
    WINDOW series AS (PARTITION BY municipality, province, report_type ORDER BY report_date)
), expected AS (
    SELECT municipality, province, report_type, c.report_date, previous_date, stated_total,
           (max(base) + sum(coalesce(number, 0)))::BIGINT AS expected_total
    FROM checked c JOIN reports r USING (municipality, province, report_type)
    WHERE r.report_date > previous_date AND r.report_date <= c.report_date GROUP BY ALL
)
SELECT *, stated_total - expected_total AS difference FROM expected WHERE difference <> 0
"""


def duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate reports and the amount by which they inflate the totals."""
    return quality.duplicate_reports(case_reports(spark, tables_dir))


DUPLICATE_REPORTS_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT report_date, municipality, province, report_type, number, number_cumulative,
       count(*) AS copies, coalesce(sum(number) - max(number), 0)::BIGINT AS excess,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM reports GROUP BY ALL HAVING copies > 1
"""


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find date ranges with no reports from a municipality, which leave its windows incomplete."""
    return quality.reporting_gaps(case_reports(spark, tables_dir))


REPORTING_GAPS_SQL = f"""
WITH {sql.REPORTS_CTE}, feed AS (SELECT max(report_date) AS last_date FROM reports), missing AS (
    SELECT municipality,
           unnest(generate_series(min(report_date), max(last_date), INTERVAL 1 DAY))::DATE AS day
    FROM reports, feed GROUP BY municipality
    EXCEPT SELECT municipality, report_date FROM reports
), runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY municipality ORDER BY day))::INT AS run
    FROM missing
)
SELECT municipality, min(day) AS gap_start, max(day) AS gap_end, count(*) AS n_days,
       max(day) = max(last_date) AS ongoing
FROM runs, feed GROUP BY municipality, run
"""


def name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find municipality names that were reported under multiple provinces."""
    return quality.name_collisions(case_reports(spark, tables_dir))


NAME_COLLISIONS_SQL = """
WITH named AS (
    SELECT *, count(DISTINCT province) OVER (PARTITION BY municipality, report_date) > 1 AS shared
    FROM case_reports WHERE municipality <> '' AND province <> ''
), pairs AS (
    SELECT municipality, province, count(*) AS n_rows, count(DISTINCT municipality_code) AS n_codes,
           count(DISTINCT report_date) FILTER (shared) AS shared_days
    FROM named GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY municipality ORDER BY n_rows DESC, province) = 1 AS is_main
FROM pairs QUALIFY count(*) OVER (PARTITION BY municipality) > 1
"""


def match_names_to_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuzzy-match each reported name to the closest official municipality by edit distance."""
    return names.match_names_to_register(
        case_reports(spark, tables_dir), municipalities(spark, tables_dir)
    )


# DuckDB measures edit distance in bytes, so first map each pair's characters to single-byte ones.
MATCH_NAMES_TO_REGISTER_SQL = """
WITH spellings AS (
    SELECT municipality AS reported_name, count(*) AS n_rows,
           regexp_extract_all(trim(lower(nfc_normalize(municipality)), ' '), '(?s).') AS letters
    FROM case_reports WHERE municipality <> '' GROUP BY municipality
), official AS (
    SELECT municipality_code,
           regexp_extract_all(trim(lower(nfc_normalize(municipality)), ' '), '(?s).') AS letters
    FROM municipalities
), pairs AS (
    SELECT reported_name, municipality_code, s.letters AS one, o.letters AS other,
           list_sort(list_distinct(s.letters || o.letters)) AS alphabet
    FROM spellings s JOIN official o ON abs(len(s.letters) - len(o.letters)) <= 2
), distances AS (
    SELECT reported_name, municipality_code, levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')
    )::INT AS distance
    FROM pairs
), closest AS (
    SELECT * FROM distances WHERE distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY reported_name)
)
SELECT reported_name, n_rows, min(municipality_code) AS municipality_code,
       min(distance) AS distance, count(municipality_code) AS n_candidates
FROM spellings LEFT JOIN closest USING (reported_name) GROUP BY reported_name, n_rows
"""


def absorb_negative_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset negative counts against earlier days, for non-negative log-scale charts and models."""
    return repairs.absorb_negative_counts(case_reports(spark, tables_dir))


ABSORB_NEGATIVE_COUNTS_SQL = f"""
WITH {sql.REPORTS_CTE}, raw AS (
    SELECT municipality, report_type, report_date, sum(coalesce(number, 0))::BIGINT AS raw_count,
           (sum(raw_count) OVER series)::BIGINT AS raw_total
    FROM reports GROUP BY municipality, report_type, report_date
    WINDOW series AS (PARTITION BY municipality, report_type ORDER BY report_date)
), repaired AS (
    SELECT *, greatest(0, min(raw_total) OVER (
        PARTITION BY municipality, report_type ORDER BY report_date
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    )) AS repaired_total
    FROM raw
)
SELECT * EXCLUDE (repaired_total),
       repaired_total - lag(repaired_total, 1, 0)
           OVER (PARTITION BY municipality, report_type ORDER BY report_date) AS repaired_count,
       repaired_total
FROM repaired
"""


def redistribute_backlogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribute cases reported after a gap evenly over the missing dates and the report date."""
    return repairs.redistribute_backlogs(case_reports(spark, tables_dir))


REDISTRIBUTE_BACKLOGS_SQL = f"""
WITH {sql.CALENDAR_CTES}, covered AS (
    SELECT c.municipality, c.report_date AS calendar_date, d.report_date, d.cases AS backlog
    FROM calendar c ASOF JOIN daily d
        ON c.municipality = d.municipality AND c.report_date <= d.report_date
    WHERE d.cases > 0 OR d.report_date = c.report_date
)
SELECT municipality, calendar_date, report_date,
       (backlog + row_number() OVER (day ORDER BY calendar_date) - 1) // count(*) OVER day AS cases
FROM covered WINDOW day AS (PARTITION BY municipality, report_date)
"""


def cleaned_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute sliding 7-day statistics after deduplicating reports and resolving misspelt names."""
    return repairs.compute_cleaned_statistics(
        case_reports(spark, tables_dir), municipalities(spark, tables_dir)
    )


CLEANED_STATISTICS_SQL = f"""
WITH {sql.REPORTS_CTE}, certain AS (
    SELECT reported_name, municipality AS official
    FROM ({MATCH_NAMES_TO_REGISTER_SQL}) JOIN municipalities USING (municipality_code)
    WHERE n_candidates = 1
), daily AS (
    SELECT coalesce(official, municipality) AS municipality, report_date, {sql.MEASURE_TOTALS}
    FROM (SELECT DISTINCT * EXCLUDE (municipality_code, received_at) FROM reports)
    LEFT JOIN certain ON reported_name = municipality GROUP BY ALL
)
{sql.windows()}
"""


def sender_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report coverage and late, duplicate, null and negative rows per municipality, for follow-up."""
    return quality.sender_scorecard(case_reports(spark, tables_dir))


SENDER_SCORECARD_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT municipality, count(DISTINCT report_date) AS n_days,
       n_days / (max(report_date) - min(report_date) + 1) AS coverage, count(*) AS n_rows,
       count(*) FILTER (received_at::DATE > report_date + 1) AS n_late,
       n_rows - count(DISTINCT (report_date, province, report_type, number, number_cumulative))
           AS n_resent,
       n_rows - count(number) AS n_blank, count(*) FILTER (number < 0) AS n_negative
FROM reports GROUP BY municipality
"""
