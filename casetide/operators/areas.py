"""Province-level and national aggregates.

Province is a skewed, low-cardinality key, so reports are always pre-aggregated by day or week
before they are grouped by area.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.definitions import MEASURES
from casetide.functions.cells import name_or_empty
from casetide.functions.dates import week_start
from casetide.functions.measures import sum_measures, number, safe_divide, sum_columns
from casetide.operators.daily import aggregate_daily_counts
from casetide.operators.windows import date_range_window, window_statistics


def compute_province_national_statistics(reports: DataFrame) -> DataFrame:
    """Compute sliding-window statistics from the daily totals of each province and the country."""
    areas = F.stack(
        F.lit(2), F.lit("province"), F.col("province"), F.lit("nation"), F.lit("")
    )
    daily = (
        aggregate_daily_counts(reports, ["province"])
        .select("*", areas.alias("area_level", "area"))
        .groupBy("area_level", "area", "report_date")
        .agg(*sum_columns(MEASURES))
    )
    return window_statistics(daily, ["area_level", "area"])


def compute_weekly_area_totals(reports: DataFrame) -> DataFrame:
    """Roll up weekly totals by municipality, province and country; each level has the same sum."""
    total_cols = [*MEASURES, "n_reports"]
    keys = ["week_start", "province", "municipality"]
    area_level = (
        F.when(F.grouping("province") == 1, "nation")
        .when(F.grouping("municipality") == 1, "province")
        .otherwise("municipality")
    )
    name_cols = [name_or_empty("province"), name_or_empty("municipality")]
    return (
        reports.groupBy(
            week_start("report_date").alias("week_start"), "province", "municipality"
        )
        .agg(*sum_measures(), F.count("*").alias("n_reports"))
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(area_level.alias("area_level"), *sum_columns(total_cols))
        .select("week_start", "area_level", *name_cols, *total_cols)
    )


def compute_weekday_effects(reports: DataFrame) -> DataFrame:
    """Compare each weekday's mean daily total to the overall mean, per province and report type."""
    window = Window.partitionBy("province", "report_type")
    daily_avg = F.col("total") / F.col("n_days")
    overall_avg = F.sum("total").over(window) / F.sum("n_days").over(window)
    return (
        reports.groupBy("province", "report_type", "report_date")
        .agg(F.sum(number()).alias("total"))
        .groupBy(
            "province", "report_type", (F.weekday("report_date") + 1).alias("weekday")
        )
        .agg(F.count("*").alias("n_days"), F.sum("total").alias("total"))
        .withColumns(
            {"daily_avg": daily_avg, "factor": safe_divide(daily_avg, overall_avg)}
        )
        .drop("total")
    )


def compute_severity_ratios(
    reports: DataFrame, days: int = 28, admission_lag: int = 7, death_lag: int = 14
) -> DataFrame:
    """Compute rolling ratios of admissions and deaths to lagged cases, per province and date."""

    def rolling_sum(measure: str, lag: int = 0) -> Column:
        return F.sum(measure).over(date_range_window(1 - days - lag, -lag, "province"))

    admissions = rolling_sum("hospital_admissions")
    deaths = rolling_sum("deaths")
    return aggregate_daily_counts(reports, ["province"]).select(
        "province",
        "report_date",
        admissions.alias("hospital_admissions"),
        deaths.alias("deaths"),
        safe_divide(admissions, rolling_sum("cases", admission_lag)).alias(
            "admission_ratio"
        ),
        safe_divide(deaths, rolling_sum("cases", death_lag)).alias("fatality_ratio"),
    )
