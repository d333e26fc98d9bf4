"""Jobs that build chart data from the published statistics CSV."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casetide.definitions import CHART_MUNICIPALITIES, SECOND_WAVE_START
from casetide.jobs.report import rolling_report
from casetide.operators.charts import (
    build_facet_series,
    unpivot_measurements,
    select_wave_rows,
    with_log_scale,
)
from casetide.sources.published import read_exports, read_statistics
from casetide.sources.tables import write_table


def load_statistics(
    spark: SparkSession, statistics_path: str, output_path: str, multiline: bool = False
) -> DataFrame:
    """Load a statistics CSV into a typed table with each row's actual report date."""
    return write_table(
        read_statistics(spark, statistics_path, multiline).drop("chart_date"),
        output_path,
    )


def wave_report(
    spark: SparkSession,
    statistics_path: str,
    municipalities: Sequence[str] = CHART_MUNICIPALITIES,
    start_date: date = SECOND_WAVE_START,
    multiline: bool = False,
) -> DataFrame:
    """Return cases, mean and stddev band per selected municipality, on linear and log scales."""
    wave_df = select_wave_rows(
        read_exports(spark, statistics_path, multiline), municipalities, start_date
    )
    return with_log_scale(build_facet_series(wave_df))


def wave_report_long(
    spark: SparkSession,
    statistics_path: str,
    municipalities: Sequence[str] = CHART_MUNICIPALITIES,
    start_date: date = SECOND_WAVE_START,
    multiline: bool = False,
) -> DataFrame:
    """Return cases and their mean for the selected municipalities, unpivoted to long format."""
    wave_df = select_wave_rows(
        read_exports(spark, statistics_path, multiline), municipalities, start_date
    )
    return unpivot_measurements(wave_df)


def feed_to_wave_report(
    spark: SparkSession,
    feed_path: str,
    statistics_path: str,
    municipalities: Sequence[str] = CHART_MUNICIPALITIES,
    start_date: date = SECOND_WAVE_START,
    multiline: bool = False,
    same_layout: bool = False,
) -> DataFrame:
    """Publish the statistics CSV for all municipalities, then build the selected series from it."""
    rolling_report(
        spark, feed_path, statistics_path, multiline=multiline, same_layout=same_layout
    )
    published_df = read_exports(spark, statistics_path, multiline)
    return build_facet_series(
        select_wave_rows(published_df, municipalities, start_date)
    )
