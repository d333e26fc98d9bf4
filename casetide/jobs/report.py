"""Jobs that publish the statistics CSV and the daily counts CSV from the feed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from casetide.definitions import WINDOW_DAYS
from casetide.operators.daily import aggregate_daily_counts_with_province
from casetide.operators.windows import compute_window_statistics
from casetide.sources import published
from casetide.sources.feed import read_feed


def export_statistics(
    reports_df: DataFrame,
    output_path: str,
    days: int = WINDOW_DAYS,
    slide_days: int = 1,
) -> DataFrame:
    """Write each municipality's sliding-window statistics as the 12-column CSV and return its rows."""
    statistics_df = compute_window_statistics(reports_df, days, slide_days)
    return _write_and_read_back(
        published.format_statistics_csv(statistics_df),
        output_path,
        published.STATISTICS_HEADERS,
    )


def export_daily_counts(reports_df: DataFrame, output_path: str) -> DataFrame:
    """Write each municipality's daily counts as the 6-column CSV and return its rows."""
    daily_df = aggregate_daily_counts_with_province(reports_df)
    return _write_and_read_back(
        published.format_daily_csv(daily_df), output_path, published.DAILY_HEADERS
    )


def rolling_report(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    days: int = WINDOW_DAYS,
    multiline: bool = False,
    same_layout: bool = False,
) -> DataFrame:
    """Run the main feed-to-statistics CSV job. Any invalid cell fails it before publishing."""
    return export_statistics(
        read_feed(spark, feed_path, multiline, same_layout), output_path, days
    )


def _write_and_read_back(
    df: DataFrame, output_path: str, headers: Mapping[str, str]
) -> DataFrame:
    published.write_csv(df, output_path)
    return published.read_csv(
        df.sparkSession, output_path, headers, multiline=True
    ).fillna("")
