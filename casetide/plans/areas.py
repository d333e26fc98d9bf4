"""Province-level and national queries."""

from pyspark.sql import DataFrame, SparkSession

from casetide.jobs.release import release_weekly_counts
from casetide.operators import areas, sketches
from casetide.plans import sql
from casetide.sources.tables import case_reports, municipalities
from casetide.workspace import new_scratch_path


def province_national_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute 7-day sliding window statistics for each province and the whole country."""
    return areas.compute_province_national_statistics(case_reports(spark, tables_dir))


PROVINCE_NATIONAL_STATISTICS_SQL = f"""
WITH {sql.REPORTS_CTE}, daily AS (
    SELECT 'province' AS area_level, province AS area, report_date, {sql.MEASURE_TOTALS}
    FROM reports GROUP BY ALL
    UNION ALL SELECT 'nation', '', report_date, {sql.MEASURE_TOTALS} FROM reports GROUP BY ALL
)
{sql.windows(keys="area_level, area")}
"""


def weekly_area_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up totals by municipality, province and country for the weekly bulletin."""
    return areas.compute_weekly_area_totals(case_reports(spark, tables_dir))


WEEKLY_AREA_TOTALS_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT {sql.WEEK_START} AS week_start, area_level,
       if(area_level = 'nation', '', province) AS province,
       if(area_level = 'municipality', municipality, '') AS municipality,
       {sql.MEASURE_TOTALS}, count(*) AS n_reports
FROM reports, (VALUES ('municipality'), ('province'), ('nation')) levels(area_level) GROUP BY ALL
"""


def weekday_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the day-of-week seasonality that the 7-day mean removes, per province and type."""
    return areas.compute_weekday_effects(case_reports(spark, tables_dir))


WEEKDAY_EFFECTS_SQL = f"""
WITH {sql.REPORTS_CTE}, daily AS (
    SELECT province, report_type, report_date, sum(coalesce(number, 0)) AS total
    FROM reports GROUP BY ALL
), overall AS (SELECT province, report_type, avg(total) AS overall_avg FROM daily GROUP BY ALL)
SELECT province, report_type, isodow(report_date)::INT AS weekday, count(*) AS n_days,
       avg(total) AS daily_avg, avg(total) / max(overall_avg) FILTER (overall_avg > 0) AS factor
FROM daily JOIN overall USING (province, report_type) GROUP BY ALL
"""


def severity_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute lag-adjusted admissions and deaths per case for each province."""
    return areas.compute_severity_ratios(case_reports(spark, tables_dir))


SEVERITY_RATIOS_SQL = f"""
WITH {sql.REPORTS_CTE}, daily AS (
    SELECT province, report_date, {sql.MEASURE_TOTALS} FROM reports GROUP BY ALL
), pairs AS (
    SELECT e.* REPLACE (d.report_date AS report_date), d.report_date - e.report_date AS age
    FROM daily d JOIN daily e USING (province)
), totals AS (
    SELECT province, report_date,
           (sum(hospital_admissions) FILTER (age BETWEEN 0 AND 27))::BIGINT AS hospital_admissions,
           (sum(deaths) FILTER (age BETWEEN 0 AND 27))::BIGINT AS deaths,
           sum(cases) FILTER (age BETWEEN 7 AND 34) AS before_admission,
           sum(cases) FILTER (age BETWEEN 14 AND 41) AS before_death
    FROM pairs GROUP BY ALL
)
SELECT province, report_date, hospital_admissions, deaths,
       if(before_admission > 0, hospital_admissions / before_admission, NULL) AS admission_ratio,
       if(before_death > 0, deaths / before_death, NULL) AS fatality_ratio
FROM totals
"""


def approx_case_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate national quantiles of municipal daily cases per 7-day window, as chart context."""
    return sketches.approx_case_quantiles(case_reports(spark, tables_dir))


def approx_affected_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of affected municipalities per province and 7-day sliding window."""
    return sketches.approx_affected_municipalities(case_reports(spark, tables_dir))


def protected_weekly_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish weekly counts as open data and report which cells were suppressed and why."""
    tables = case_reports(spark, tables_dir), municipalities(spark, tables_dir)
    return release_weekly_counts(*tables, new_scratch_path(spark, "weekly-release"))
