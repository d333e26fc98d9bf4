"""Queries for population-normalised incidence rates."""

from pyspark.sql import DataFrame, SparkSession

from casetide.operators import incidence
from casetide.plans import sql
from casetide.sources.tables import case_reports, municipalities


def _read_reports_and_register(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    return case_reports(spark, tables_dir), municipalities(spark, tables_dir)


def rolling_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute 7-day totals per 100,000 inhabitants, to compare municipalities of different sizes."""
    return incidence.compute_rolling_incidence(
        *_read_reports_and_register(spark, tables_dir)
    )


WINDOW_TOTALS_CTES = f"""{sql.REGISTERED_CTE}, totals AS (
    SELECT municipality_code, window_date, municipality, province, population, {sql.MEASURE_TOTALS}
    FROM {sql.explode_into_windows("registered")} GROUP BY ALL
)"""
ROLLING_INCIDENCE_SQL = f"""
WITH {WINDOW_TOTALS_CTES}
SELECT * EXCLUDE (population),
       hospital_admissions * 100000 / population AS hospital_admissions_per_100k,
       cases * 100000 / population AS cases_per_100k,
       deaths * 100000 / population AS deaths_per_100k
FROM totals
"""


def weekly_top_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten municipalities by incidence for each province and week."""
    return incidence.rank_weekly_top_municipalities(
        *_read_reports_and_register(spark, tables_dir)
    )


WEEKLY_TOP_MUNICIPALITIES_SQL = f"""
WITH {sql.WEEKLY_INCIDENCE_CTES}
SELECT province, week_start,
       (row_number() OVER (
           PARTITION BY province, week_start ORDER BY cases / population DESC, municipality_code
       ))::INT AS place,
       municipality_code, municipality, cases, cases * 100000 / population AS cases_per_100k
FROM weekly QUALIFY place <= 10
"""


def outbreak_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each municipality's runs of consecutive days at alert level, with their peaks."""
    return incidence.outbreak_episodes(*_read_reports_and_register(spark, tables_dir))


OUTBREAK_EPISODES_SQL = f"""
WITH {WINDOW_TOTALS_CTES}, high AS (SELECT * FROM totals WHERE cases * 100000 >= 250 * population),
starts AS (
    SELECT municipality_code, window_date AS start_date FROM high
    EXCEPT SELECT municipality_code, window_date + 1 FROM high
)
SELECT high.municipality_code, start_date, max(window_date) AS end_date, count(*) AS n_days,
       first(window_date ORDER BY cases DESC, window_date) AS peak_date, max(cases) AS peak_cases
FROM high ASOF JOIN starts
    ON high.municipality_code = starts.municipality_code AND window_date >= start_date
GROUP BY ALL
"""
