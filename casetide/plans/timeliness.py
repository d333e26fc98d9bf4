"""Queries on reporting delays and late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casetide.operators import sketches, timeliness
from casetide.plans import sql
from casetide.sources.tables import case_reports


def reporting_delay_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute cumulative counts by reporting delay for each province, report type and date."""
    return timeliness.reporting_delay_triangle(case_reports(spark, tables_dir))


REPORTING_DELAY_TRIANGLE_SQL = f"""
WITH {sql.REPORTS_CTE}, steps AS (
    SELECT province, report_type, report_date,
           greatest(received_at::DATE - report_date, 0)::INT AS delay_days,
           count(*) AS n_rows, sum(coalesce(number, 0))::BIGINT AS added
    FROM reports GROUP BY ALL
)
SELECT *, (sum(added) OVER (whole ORDER BY delay_days))::BIGINT AS known_total,
       if(sum(added) OVER whole > 0, known_total / sum(added) OVER whole, NULL) AS known_share
FROM steps WINDOW whole AS (PARTITION BY province, report_type, report_date)
"""


def lateness_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the late rows the streaming rolling report would drop at each allowed lateness."""
    return timeliness.lateness_loss(case_reports(spark, tables_dir))


LATENESS_LOSS_SQL = """
WITH fronts AS (
    SELECT received_at::DATE AS arrival, max(max(report_date)) OVER (
        ORDER BY received_at::DATE ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS front
    FROM case_reports GROUP BY received_at::DATE
), losses AS (
    SELECT lateness_days, report_type, len([
        ahead FOR ahead IN range(7) IF front > report_date + ahead::INT + lateness_days
    ]) AS missed
    FROM case_reports JOIN fronts ON arrival = received_at::DATE,
         (VALUES (0), (1), (2), (3), (7), (14), (28)) choices(lateness_days)
)
SELECT lateness_days, report_type, count(*) AS n_rows,
       count(*) FILTER (missed BETWEEN 1 AND 6) AS partly_lost,
       count(*) FILTER (missed = 7) AS wholly_lost, sum(missed)::BIGINT AS missed_windows
FROM losses GROUP BY ALL
"""


def nowcast_cases(
    spark: SparkSession, tables_dir: str, as_of: date = date(2020, 10, 15)
) -> DataFrame:
    """Scale up recent, incomplete case counts so reporting delays don't look like a decline."""
    return timeliness.nowcast_cases(case_reports(spark, tables_dir), as_of)


NOWCAST_CASES_SQL = f"""
WITH {sql.REPORTS_CTE}, known AS (
    SELECT *, DATE '2020-10-15' - report_date AS age, received_at::DATE - report_date AS delay
    FROM reports WHERE report_type = 'Totaal' AND received_at::DATE <= '2020-10-15'
), learned AS (
    SELECT province, ages.age, sum(number) FILTER (delay <= ages.age) AS early,
           sum(number) FILTER (delay <= 28) AS settled
    FROM known, range(14) ages(age) WHERE known.age >= 28 GROUP BY ALL
), recent AS (
    SELECT province, municipality, report_date, age, sum(coalesce(number, 0))::BIGINT AS known_cases
    FROM known WHERE age BETWEEN 0 AND 13 GROUP BY ALL
)
SELECT province, municipality, report_date, known_cases,
       if(early > 0 AND settled > 0, early / settled, NULL) AS completeness,
       known_cases / completeness AS nowcast
FROM recent LEFT JOIN learned USING (province, age)
"""


def nowcast_backtest(
    spark: SparkSession, tables_dir: str, as_of: date = date(2020, 10, 15)
) -> DataFrame:
    """Compare the nowcast and the raw counts known on ``as_of`` against the final counts."""
    return timeliness.nowcast_backtest(case_reports(spark, tables_dir), as_of)


NOWCAST_BACKTEST_SQL = f"""
WITH {sql.REPORTS_CTE}, outcomes AS (
    SELECT province, report_date, coalesce(sum(number), 0)::BIGINT AS final_cases,
           coalesce(sum(number) FILTER (received_at < '2020-10-16'), 0)::BIGINT AS known_cases
    FROM reports WHERE report_type = 'Totaal' AND report_date BETWEEN '2020-10-02' AND '2020-10-15'
    GROUP BY ALL
), nowcasts AS (
    SELECT province, report_date, sum(nowcast) AS nowcast FROM ({NOWCAST_CASES_SQL}) GROUP BY ALL
)
SELECT *, if(final_cases > 0, (known_cases - final_cases) / final_cases, NULL) AS known_error,
       if(final_cases > 0, (nowcast - final_cases) / final_cases, NULL) AS nowcast_error
FROM outcomes LEFT JOIN nowcasts USING (province, report_date)
"""


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate reporting delay quantiles per province and month."""
    return sketches.approx_delay_quantiles(case_reports(spark, tables_dir))
