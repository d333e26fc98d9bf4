"""Queries on case trends per municipality."""

from pyspark.sql import DataFrame, SparkSession

from casetide.operators import trends
from casetide.plans import sql
from casetide.sources.tables import case_reports


def multi_length_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute untruncated 7-, 14- and 28-day rolling statistics for comparing trends."""
    return trends.multi_length_statistics(case_reports(spark, tables_dir))


MULTI_LENGTH_STATISTICS_SQL = f"""
WITH {sql.DAILY_CTES}
SELECT d.municipality, d.report_date, length_days, count(*) AS n_days,
       sum(e.cases)::BIGINT AS cases_sum, avg(e.cases) AS cases_avg,
       stddev_pop(e.cases) AS cases_stddev
FROM daily d JOIN daily e USING (municipality), (VALUES (7), (14), (28)) lengths(length_days)
WHERE d.report_date - e.report_date BETWEEN 0 AND length_days - 1 GROUP BY ALL
"""


def calendar_filled_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-fill missing dates, then compute running totals and a 7-day mean of daily cases."""
    return trends.calendar_filled_statistics(case_reports(spark, tables_dir))


CALENDAR_FILLED_STATISTICS_SQL = f"""
WITH {sql.CALENDAR_CTES}
SELECT municipality, report_date AS calendar_date, reported, cases,
       (sum(cases) OVER series)::BIGINT AS cases_total,
       avg(cases) OVER (series ROWS 6 PRECEDING) AS cases_avg
FROM filled WINDOW series AS (PARTITION BY municipality ORDER BY report_date)
"""


def weekly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute week-over-week case growth and the implied doubling or halving time."""
    return trends.weekly_growth(case_reports(spark, tables_dir))


WEEKLY_GROWTH_SQL = f"""
WITH {sql.WEEKLY_CTES}
SELECT w.municipality, w.week_start, w.cases, p.cases AS previous_cases,
       if(w.cases > 0 AND p.cases > 0, w.cases / p.cases, NULL) AS growth_ratio,
       7 * ln(2) / ln(nullif(growth_ratio, 1)) AS doubling_days
FROM weekly w
LEFT JOIN weekly p ON p.municipality = w.municipality AND p.week_start = w.week_start - 7
"""


def band_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect spikes above the preceding week's baseline, indicating outbreaks or data errors."""
    return trends.band_breaches(case_reports(spark, tables_dir))


BASELINE_CTES = f"""{sql.DAILY_CTES}, baselines AS (
    SELECT d.municipality, d.report_date, d.cases, count(*) AS baseline_days,
           {sql.mean("b.cases")} AS baseline_avg, {sql.stddev("b.cases")} AS baseline_stddev
    FROM daily d JOIN daily b USING (municipality)
    WHERE d.report_date - b.report_date BETWEEN 1 AND 7 GROUP BY ALL
)"""
BAND_BREACHES_SQL = f"""
WITH {BASELINE_CTES}
SELECT *, baseline_avg + 3 * greatest(baseline_stddev, 1) AS threshold
FROM baselines WHERE baseline_days >= 4 AND cases > threshold
"""


def sustained_rises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect days with a sustained rise in cases above the recent baseline, using CUSUM."""
    return trends.sustained_rises(case_reports(spark, tables_dir))


SUSTAINED_RISES_SQL = f"""
WITH {BASELINE_CTES}, steps AS (
    SELECT *, greatest(baseline_stddev, 1) AS deviation,
           least(cases - baseline_avg - deviation, 2 * deviation) AS step
    FROM baselines WHERE baseline_days >= 4
)
SELECT municipality, report_date, cases, baseline_avg, baseline_stddev,
       list_reduce(
           list(step) OVER (PARTITION BY municipality ORDER BY report_date),
           lambda so_far, added: greatest(so_far + added, 0), 0::BIGINT
       ) AS excess
FROM steps QUALIFY excess > 3 * deviation
"""


def wave_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the totals and peak of the first and second waves per municipality."""
    return trends.wave_peaks(case_reports(spark, tables_dir))


WAVE_PEAKS_SQL = f"""
WITH {sql.DAILY_CTES}, means AS (
    SELECT *, trunc(sum(cases) OVER week / count(*) OVER week)::BIGINT AS mean
    FROM daily
    WINDOW week AS (PARTITION BY municipality ORDER BY report_date RANGE INTERVAL 6 DAY PRECEDING)
)
SELECT municipality, if(report_date < '2020-07-01', 1, 2) AS wave, count(*) AS n_days,
       sum(hospital_admissions)::BIGINT AS hospital_admissions, sum(cases)::BIGINT AS cases,
       sum(deaths)::BIGINT AS deaths,
       first(report_date ORDER BY mean DESC, report_date) AS peak_date, max(mean) AS peak_avg
FROM means GROUP BY ALL
"""


def reproduction_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the effective reproduction number per municipality and reported day."""
    return trends.reproduction_number(case_reports(spark, tables_dir))


INFECTION_PRESSURE_EXPR = " + ".join(
    f"{weight} * lag(y, {lag_days}, 0) OVER series"
    for lag_days, weight in enumerate(trends.GENERATION_WEIGHTS, 1)
)
REPRODUCTION_NUMBER_SQL = f"""
WITH {sql.CALENDAR_CTES}, pressures AS (
    SELECT *, ({INFECTION_PRESSURE_EXPR}) / 16 AS pressure
    FROM (SELECT *, greatest(cases, 0) AS y FROM filled)
    WINDOW series AS (PARTITION BY municipality ORDER BY report_date)
)
SELECT municipality, report_date, (sum(y) OVER week)::BIGINT AS week_cases,
       sum(pressure) OVER week AS week_pressure,
       week_cases / nullif(week_pressure, 0) AS reproduction
FROM pressures WINDOW week AS (PARTITION BY municipality ORDER BY report_date ROWS 6 PRECEDING)
QUALIFY reported AND row_number() OVER week > 13
"""


def admission_lag_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlate cases with later hospital admissions at each lag from 0 to 21 days."""
    return trends.admission_lag_correlation(case_reports(spark, tables_dir))


ADMISSION_LAG_CORRELATION_SQL = f"""
WITH {sql.DAILY_CTES}
SELECT municipality, (a.report_date - c.report_date)::INT AS lag_days, count(*) AS n_pairs,
       if(count(DISTINCT c.cases) > 1 AND count(DISTINCT a.hospital_admissions) > 1,
          corr(c.cases, a.hospital_admissions), NULL) AS correlation
FROM daily c JOIN daily a USING (municipality)
WHERE lag_days BETWEEN 0 AND 21 GROUP BY municipality, lag_days HAVING n_pairs >= 30
"""
