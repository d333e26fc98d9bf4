"""Queries that profile the exported statistics and prepare them for charts."""

from pyspark.sql import DataFrame, SparkSession

from casetide.definitions import CHART_MUNICIPALITIES, MEASURES, SECOND_WAVE_START
from casetide.operators import charts, profile
from casetide.plans import sql
from casetide.sources.published import parse_exported_statistics
from casetide.sources.tables import stats_exports


def _read_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_exported_statistics(stats_exports(spark, tables_dir))


def stats_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the data type, row count, null count and min/max of each exported column."""
    return profile.profile_columns(stats_exports(spark, tables_dir))


STATS_PROFILE_SQL = sql.profile_query("stats_exports")


def municipality_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the distinct exported municipality names as sorted, consecutive category levels."""
    return profile.index_category_levels(
        stats_exports(spark, tables_dir), "municipality"
    )


MUNICIPALITY_LEVELS_SQL = f"""
WITH {sql.EXPORTS_CTE}
SELECT municipality, row_number() OVER (ORDER BY municipality) AS level_no, count(*) AS n_rows
FROM exports GROUP BY municipality
"""


def filter_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter the exported rows to the charted municipalities."""
    exports = stats_exports(spark, tables_dir)
    return parse_exported_statistics(
        charts.only_municipalities(exports, CHART_MUNICIPALITIES)
    )


FILTER_MUNICIPALITIES_SQL = f"""
WITH {sql.EXPORTS_CTE} SELECT * FROM exports WHERE municipality IN {CHART_MUNICIPALITIES}
"""


def filter_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter the exported rows to chart dates on or after the start of the second wave."""
    return parse_exported_statistics(
        charts.only_since(stats_exports(spark, tables_dir), SECOND_WAVE_START)
    )


FILTER_SINCE_SQL = f"""
WITH {sql.EXPORTS_CTE} SELECT * FROM exports WHERE chart_date >= DATE '{SECOND_WAVE_START}'
"""


def unpivot_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot each exported row into two: one for the case count and one for its mean."""
    return charts.unpivot_measurements(_read_statistics(spark, tables_dir))


UNPIVOT_MEASURES_SQL = f"""
WITH {sql.EXPORTS_CTE}
SELECT * EXCLUDE (report_date, cases, cases_avg),
       unnest(['Cases', 'CasesAvg']) AS measurement, unnest([cases, cases_avg]) AS value
FROM exports
"""


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each column of the long-format chart table as a sanity check before plotting."""
    return profile.profile_columns(unpivot_measures(spark, tables_dir))


TABLE_PROFILE_SQL = sql.profile_query(f"({UNPIVOT_MEASURES_SQL})")


def deviation_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each exported row's cases, their mean and a +/- 1 standard deviation band."""
    return charts.build_chart_points(_read_statistics(spark, tables_dir))


DEVIATION_BAND_SQL = f"""
WITH {sql.EXPORTS_CTE}
SELECT municipality, chart_date, cases, cases_avg,
       cases_avg - cases_stddev AS band_low, cases_avg + cases_stddev AS band_high
FROM exports
"""


def log_scale_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add log10 columns for the cases, mean and deviation band of each exported row."""
    return charts.with_log_scale(deviation_band(spark, tables_dir))


LOG_COLUMNS = ", ".join(
    f"log10(if({name} > 0, {name}, NULL)) AS log_{name}" for name in charts.PLOT_COLUMNS
)
LOG_SCALE_SERIES_SQL = f"SELECT *, {LOG_COLUMNS} FROM ({DEVIATION_BAND_SQL})"


def facet_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build one series of numbered chart points per exported municipality."""
    return charts.build_facet_series(_read_statistics(spark, tables_dir))


CHART_POINT_COLUMNS = """
municipality,
row_number() OVER (
    PARTITION BY municipality ORDER BY chart_date, cases, cases_avg, band_high
) AS point_no,
chart_date, cases, cases_avg, band_low, band_high
"""
FACET_SERIES_SQL = f"SELECT {CHART_POINT_COLUMNS} FROM ({DEVIATION_BAND_SQL})"


def all_measure_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the count, mean and deviation band of all three measures for each exported row."""
    return charts.all_measure_bands(_read_statistics(spark, tables_dir))


ALL_MEASURE_BANDS_SQL = f"WITH {sql.EXPORTS_CTE} " + " UNION ALL ".join(f"""
    SELECT municipality, report_date, '{name}' AS measure, {name} AS value, {name}_avg AS value_avg,
           {name}_avg - {name}_stddev AS band_low, {name}_avg + {name}_stddev AS band_high,
           CASE WHEN {name} < band_low THEN 'below' WHEN {name} > band_high THEN 'above'
                ELSE 'inside' END AS placement
    FROM exports
    """ for name in MEASURES)
