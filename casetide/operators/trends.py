"""Time series analysis of cases per municipality: trends, growth, peaks and outliers."""

from collections.abc import Sequence
from datetime import date
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.definitions import MEASURES, SECOND_WAVE_START, WINDOW_DAYS
from casetide.functions.measures import safe_divide, sum_columns
from casetide.functions.moments import (
    moment_terms,
    variance_numerator_exprs,
    with_avg_and_stddev,
)
from casetide.operators.daily import (
    aggregate_daily_cases,
    aggregate_daily_counts,
    aggregate_weekly_cases,
)
from casetide.operators.windows import (
    date_ordered_window,
    date_range_window,
    running_sum_delta,
    trailing_days_window,
    build_window_rows,
    with_running_sums,
)

# Generation interval: relative probability that a case causes another 1, 2, ... days later.
GENERATION_WEIGHTS = (1, 2, 3, 4, 3, 2, 1)


def multi_length_statistics(
    reports: DataFrame, lengths: Sequence[int] = (7, 14, 28)
) -> DataFrame:
    """Compute untruncated trailing statistics over reported days, per report date and length.

    All window lengths share the same running sums, so long windows cost no more than short ones.
    """
    keys = ["municipality"]
    terms = {"n_days": "1", **moment_terms(["cases"])}
    sums_per_length = [
        F.struct(
            F.lit(days).alias("length_days"),
            *[running_sum_delta(name, keys, days).alias(name) for name in terms],
        )
        for days in lengths
    ]
    wide_expr, narrow_expr = variance_numerator_exprs("cases", "n_days")
    return (
        build_window_rows(
            with_running_sums(aggregate_daily_cases(reports), keys, terms),
            keys,
            max(lengths),
        )
        .withColumn("lengths", F.array(*sums_per_length))
        .filter(F.col("window_date") == F.col("report_date"))
        .select(*keys, "report_date", F.inline("lengths"))
        .selectExpr(
            *keys,
            "report_date",
            "length_days",
            "n_days",
            "_cases_total as cases_sum",
            "_cases_total / n_days as cases_avg",
            f"coalesce(sqrt({wide_expr}), sqrt({narrow_expr})) / n_days as cases_stddev",
        )
    )


def calendar_filled_statistics(
    reports: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute case statistics from each municipality's first report to last, zero-filling gaps."""
    date_window = date_ordered_window("municipality")
    gap_end = F.coalesce(
        F.date_sub(F.lead("report_date").over(date_window), 1), "report_date"
    )
    is_reported = F.col("calendar_date") == F.col("report_date")
    cases = F.when(is_reported, F.col("cases")).otherwise(0)
    frame = (
        Window.partitionBy("municipality")
        .orderBy("calendar_date")
        .rowsBetween(1 - days, 0)
    )
    return (
        aggregate_daily_cases(reports)
        .withColumns(
            {"until": gap_end, "cases_total": F.sum("cases").over(date_window)}
        )
        .withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.datediff("until", "report_date")))
        )
        .withColumn("calendar_date", F.date_add("report_date", "ahead"))
        .withColumns({"reported": is_reported, "cases": cases})
        .withColumn("cases_avg", F.avg("cases").over(frame))
        .select(
            "municipality",
            "calendar_date",
            "reported",
            "cases",
            "cases_total",
            "cases_avg",
        )
    )


def value_at_week_offset(
    column: str, weeks: int, keys: Sequence[str] = ("municipality",)
) -> Column:
    """Return a weekly series' value at an offset of ``weeks`` calendar weeks, or null if absent."""
    return F.max(column).over(
        date_range_window(7 * weeks, 7 * weeks, *keys, dated_by="week_start")
    )


def weekly_growth(reports: DataFrame) -> DataFrame:
    """Compute week-over-week case growth and doubling time in days (negative for halving time)."""
    cases = F.col("cases")
    growth = F.col("growth_ratio")
    return (
        aggregate_weekly_cases(reports)
        .withColumn("previous_cases", value_at_week_offset("cases", -1))
        .withColumn(
            "growth_ratio",
            F.when(cases > 0, safe_divide(cases, F.col("previous_cases"))),
        )
        .withColumn("doubling_days", F.when(growth != 1, 7 * log(2) / F.ln(growth)))
    )


def with_baseline(daily: DataFrame, min_days: int) -> DataFrame:
    """Add the prior week's case statistics, requiring at least ``min_days`` reported days in it."""
    baseline_window = date_range_window(-WINDOW_DAYS, -1, "municipality")
    terms = {"baseline_days": "1", **moment_terms(["cases"])}
    baseline = {
        name: F.sum(F.expr(term)).over(baseline_window) for name, term in terms.items()
    }
    return (
        with_avg_and_stddev(daily.withColumns(baseline), {"cases": "baseline_days"})
        .withColumnsRenamed(
            {"cases_avg": "baseline_avg", "cases_stddev": "baseline_stddev"}
        )
        .filter(F.col("baseline_days") >= min_days)
    )


def floored_baseline_stddev() -> Column:
    """Floor the baseline standard deviation at 1 so small rises after a flat week don't alert."""
    return F.greatest("baseline_stddev", F.lit(1))


def band_breaches(
    reports: DataFrame, n_stddevs: int = 3, min_days: int = 4
) -> DataFrame:
    """Find days with cases over ``n_stddevs`` standard deviations above the prior week's mean."""
    return (
        with_baseline(aggregate_daily_cases(reports), min_days)
        .withColumn(
            "threshold", F.col("baseline_avg") + n_stddevs * floored_baseline_stddev()
        )
        .filter(F.col("cases") > F.col("threshold"))
    )


def sustained_rises(
    reports: DataFrame, n_stddevs: int = 3, max_step: int = 2, min_days: int = 4
) -> DataFrame:
    """Find days where the CUSUM statistic (Page, 1954) exceeds ``n_stddevs`` standard deviations.

    Each day contributes its cases minus the prior week's mean and one standard deviation, and
    ``excess`` is floored at 0. The daily contribution is capped at ``max_step`` standard
    deviations, so a single backlog or data entry error does not trigger an alert.
    """
    date_window = date_ordered_window("municipality")
    stddev = floored_baseline_stddev()
    step = F.least(F.col("cases") - F.col("baseline_avg") - stddev, max_step * stddev)
    # A cumulative sum floored at 0 equals the plain running sum minus its running minimum.
    running_min = F.least(F.min("summed").over(date_window), F.lit(0))
    return (
        with_baseline(aggregate_daily_cases(reports), min_days)
        .withColumn("summed", F.sum(step).over(date_window))
        .withColumn("excess", F.col("summed") - running_min)
        .filter(F.col("excess") > n_stddevs * stddev)
        .drop("baseline_days", "summed")
    )


def peak_date(date_column: str, value_column: str) -> Column:
    """Return an aggregate expression for the earliest date with the maximum value."""
    return F.min(F.struct(-F.col(value_column), date_column))[date_column].alias(
        "peak_date"
    )


def wave_peaks(
    reports: DataFrame, second_wave_start: date = SECOND_WAVE_START
) -> DataFrame:
    """Compute totals and the value and date of the peak 7-day mean per municipality and wave."""
    week_window = trailing_days_window("municipality", WINDOW_DAYS)
    wave = F.when(F.col("report_date") < second_wave_start, 1).otherwise(2)
    return (
        aggregate_daily_counts(reports)
        .withColumns(
            {
                "total": F.sum("cases").over(week_window),
                "days": F.count("cases").over(week_window),
            }
        )
        .withColumn("mean", F.expr("total div days"))
        .groupBy("municipality", wave.alias("wave"))
        .agg(
            F.count("*").alias("n_days"),
            *sum_columns(MEASURES),
            peak_date("report_date", "mean"),
            F.max("mean").alias("peak_avg"),
        )
    )


def reproduction_number(
    reports: DataFrame, weights: Sequence[int] = GENERATION_WEIGHTS
) -> DataFrame:
    """Estimate the daily effective reproduction number by the renewal equation (Cori et al., 2013).

    The estimate is a week's cases divided by the infection pressure from earlier cases on that
    week. Negative counts and missing days count as zero. Days without a full lookback are excluded.
    """
    lookback_days = WINDOW_DAYS - 1 + len(weights)
    # The portion of a case's weight that falls within the week ending ``age`` days after it.
    weights_by_age = [
        sum(weights[max(age - WINDOW_DAYS, 0) : age])
        for age in range(lookback_days + 1)
    ]
    running_window = date_range_window(Window.unboundedPreceding, 0, "municipality")
    history = F.collect_list(F.struct("report_date", "cases"))
    pressure = F.aggregate(
        "history",
        F.lit(0).cast("bigint"),
        lambda acc, day: acc
        + day["cases"]
        * F.get(F.lit(weights_by_age), F.datediff("report_date", day["report_date"])),
    )
    return (
        aggregate_daily_cases(reports)
        .withColumn("cases", F.greatest("cases", F.lit(0)))
        .select(
            "municipality",
            "report_date",
            F.min("report_date").over(running_window).alias("first_date"),
            F.sum("cases")
            .over(trailing_days_window("municipality", WINDOW_DAYS))
            .alias("week_cases"),
            history.over(trailing_days_window("municipality", lookback_days + 1)).alias(
                "history"
            ),
        )
        .filter(F.datediff("report_date", "first_date") >= lookback_days)
        .withColumn("week_pressure", pressure / sum(weights))
        .withColumn(
            "reproduction", safe_divide(F.col("week_cases"), F.col("week_pressure"))
        )
        .drop("first_date", "history")
    )


def admission_lag_correlation(
    reports: DataFrame, max_lag: int = 21, min_pairs: int = 30
) -> DataFrame:
    """Compute the Pearson correlation of cases with later admissions per municipality and lag.

    Pairs are collected with a forward-looking window frame, which avoids both a self-join and a
    shuffle of the pairs.
    """
    lookahead_window = date_range_window(0, max_lag, "municipality")
    later_admissions = F.struct(
        F.col("report_date").alias("later_date"), "hospital_admissions"
    )
    # The co-moments are exactly 0 for a constant series, where ``corr`` would divide by zero.
    stddev_product = F.sqrt(F.var_pop("cases") * F.var_pop("hospital_admissions"))
    return (
        aggregate_daily_counts(reports, measures=["cases", "hospital_admissions"])
        .withColumn("later", F.collect_list(later_admissions).over(lookahead_window))
        .select("municipality", "report_date", "cases", F.inline("later"))
        .groupBy(
            "municipality", F.datediff("later_date", "report_date").alias("lag_days")
        )
        .agg(
            F.count("*").alias("n_pairs"),
            safe_divide(
                F.covar_pop("cases", "hospital_admissions"), stddev_product
            ).alias("correlation"),
        )
        .filter(F.col("n_pairs") >= min_pairs)
    )
