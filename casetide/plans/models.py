"""Queries that fit models to the case series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casetide.models import admissions, curves, forecast, peers, series, surge
from casetide.plans import sql
from casetide.sources.tables import case_reports, municipalities


def smoothed_level_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exponentially smoothed case level and trend, which lag less than the 7-day mean."""
    return series.smooth_level_and_trend(case_reports(spark, tables_dir))


def infection_back_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate infection dates by back-projecting cases over the infection-to-test delay."""
    return series.back_project_infections(case_reports(spark, tables_dir))


def wave_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment each municipality's case series into epidemic phases."""
    return series.segment_waves(case_reports(spark, tables_dir))


def case_forecast(
    spark: SparkSession, tables_dir: str, cutoff_date: date = date(2020, 9, 27)
) -> DataFrame:
    """Backtest the week-ahead forecast against the 7-day mean baseline and the reported actuals."""
    return forecast.forecast_cases(case_reports(spark, tables_dir), cutoff_date)


def surge_classifier(
    spark: SparkSession, tables_dir: str, score_from: date = date(2020, 8, 31)
) -> DataFrame:
    """Predict weekly surge probabilities from ``score_from`` onwards, training on earlier weeks."""
    return surge.predict_surges(case_reports(spark, tables_dir), score_from)


def curve_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster municipalities by epidemic curve shape, so five charts can summarise them all."""
    return curves.cluster_epidemic_curves(case_reports(spark, tables_dir))


def peer_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each municipality's five most similar peers by weekly incidence, for comparison charts."""
    tables = case_reports(spark, tables_dir), municipalities(spark, tables_dir)
    return peers.find_nearest_peers(peers.build_incidence_curves(*tables))


def admissions_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a linear model per province of weekly admissions on current and previous-week cases."""
    return admissions.fit_admissions_regression(case_reports(spark, tables_dir))


ADMISSIONS_REGRESSION_SQL = f"""
WITH {sql.REPORTS_CTE}, weekly AS (
    SELECT province, municipality, {sql.WEEK_START} AS week_start, {sql.MEASURE_TOTALS} FROM reports GROUP BY ALL
), observations AS (
    SELECT province, w.hospital_admissions AS y, w.cases AS u, p.cases AS v
    FROM weekly w JOIN weekly p USING (province, municipality) WHERE p.week_start = w.week_start - 7
), fits AS (
    SELECT province, count(*) AS n_weeks, avg(y) AS my, avg(u) AS mu, avg(v) AS mv,
           var_pop(u) AS uu, var_pop(v) AS vv, var_pop(y) AS yy,
           covar_pop(u, v) AS uv, covar_pop(u, y) AS uy, covar_pop(v, y) AS vy,
           if(uv * uv < (1 - 1e-12) * uu * vv, uu * vv - uv * uv, NULL) AS determinant,
           (uy * vv - vy * uv) / determinant AS coef_cases,
           (vy * uu - uy * uv) / determinant AS coef_previous
    FROM observations GROUP BY province HAVING n_weeks >= 20
)
SELECT province, n_weeks, my - coef_cases * mu - coef_previous * mv AS intercept,
       coef_cases, coef_previous,
       (coef_cases * uy + coef_previous * vy) / nullif(yy, 0) AS r_squared
FROM fits
"""
