"""Week-ahead forecast of daily cases, using one model trained on all municipalities.

Dates are bucketed into seven-day periods ending on the last known date. Each reported day is a
training example, with features from the two preceding periods. The model is a median regression on
log cases, which is far more robust to backlogs and data entry errors than least squares.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.functions.measures import log_count, count_for_measure
from casetide.functions.moments import sorted_array_median
from casetide.workspace import checkpoint

HORIZON_DAYS = 7
# Iteratively reweighted least squares (IRLS): weighting each example by its inverse residual
# minimizes absolute error. The floor stops a near-zero residual from dominating the weights.
IRLS_ITERATIONS = 3
ERROR_FLOOR = 0.1
RIDGE_PENALTY = 1e-5
# Cap forecasts at roughly the log of the maximum 64-bit count.
MAX_LOG_FORECAST = 43.0


def forecast_cases(
    reports: DataFrame, last_date: date, min_days: int = 28
) -> DataFrame:
    """Forecast the seven days after ``last_date`` using reports up to that date.

    A municipality needs at least ``min_days`` reported days by then, including one in the last
    period. ``baseline`` is that period's mean, and ``actual`` is the count reported later, if any.
    """
    forecast_start = F.lit(last_date + timedelta(1))
    periods = _with_period_features(
        checkpoint(_aggregate_periods(reports, forecast_start))
    )
    log_forecast = _fit_log_forecast(
        periods.filter(F.col("period") < -1)
        .select("*", F.posexplode("following").alias("day", "cases"))
        .filter(F.col("cases").isNotNull())
        .withColumn("label", log_count("cases"))
    )
    predicted = F.expm1(
        F.least(F.greatest(log_forecast, F.lit(0)), F.lit(MAX_LOG_FORECAST))
    )
    return (
        periods.filter((F.col("period") == -1) & (F.col("days_so_far") >= min_days))
        .withColumn("day", F.explode(F.lit(list(range(HORIZON_DAYS)))))
        .select(
            "municipality",
            F.date_add(forecast_start, "day").alias("forecast_date"),
            predicted.alias("predicted"),
            "baseline",
            F.get("following", F.col("day")).alias("actual"),
        )
    )


def _aggregate_periods(reports: DataFrame, forecast_start: Column) -> DataFrame:
    """Aggregate daily cases into a ``days`` array per municipality and period.

    Unreported days are null. Period 0 is the forecast period.
    """
    daily_sums = [
        F.expr(f"sum(cases) filter (where day = {day})") for day in range(HORIZON_DAYS)
    ]
    total = F.aggregate(
        "reported", F.lit(0).cast("bigint"), lambda acc, cases: acc + cases
    )
    offset = F.datediff("report_date", forecast_start)
    return (
        reports.filter(F.col("report_date") < F.date_add(forecast_start, HORIZON_DAYS))
        .withColumn("cases", count_for_measure("cases"))
        .withColumns(
            {
                "period": F.floor(offset / HORIZON_DAYS),
                "day": F.pmod(offset, HORIZON_DAYS),
            }
        )
        .groupBy("municipality", "period")
        .agg(F.array(*daily_sums).alias("days"))
        .withColumn("reported", F.sort_array(F.array_compact("days")))
        .withColumn("logs", F.transform("reported", lambda cases: log_count(cases)))
        .select(
            "municipality",
            "period",
            "days",
            F.size("reported").alias("n_days"),
            F.greatest(total / F.size("reported"), F.lit(0.0)).alias("baseline"),
            sorted_array_median("logs").alias("median"),
        )
    )


def _with_period_features(periods: DataFrame) -> DataFrame:
    """Add features as of the end of each period, and the next period's days as ``following``."""
    window = Window.partitionBy("municipality").orderBy("period")
    features = periods.withColumns(
        {
            "growth": F.col("median")
            - F.max("median").over(window.rangeBetween(-1, -1)),
            "following": F.first("days").over(window.rangeBetween(1, 1)),
            "days_so_far": F.sum("n_days").over(window),
        }
    )
    # Safe to broadcast: one row per period.
    national = features.groupBy("period").agg(F.avg("growth").alias("national_growth"))
    return features.join(F.broadcast(national), "period").fillna(
        0.0, ["growth", "national_growth"]
    )


def _fit_log_forecast(examples: DataFrame) -> Column:
    """Fit the model and return the log forecast as a column expression.

    Falls back to the last period's median if there are no training examples.
    """
    terms = [
        "median",
        "ln(1 + baseline)",
        "growth",
        "national_growth",
        "national_growth * median",
    ]
    # Add interaction terms, as the day-of-week effect is stronger for large counts.
    for day in range(1, HORIZON_DAYS):
        terms += [f"if(day = {day}, 1, 0)", f"if(day = {day}, median, 0)"]
    examples = checkpoint(
        examples.select(
            "label", "day", "median", "baseline", "growth", "national_growth"
        )
    )
    forecast = F.col("median")
    if examples.isEmpty():
        return forecast
    features = array_to_vector(F.expr(f"array({', '.join(terms)})"))
    # Unlike LinearRegression, this fits in one pass, with no second pass for a training summary.
    regression = GeneralizedLinearRegression(regParam=RIDGE_PENALTY, weightCol="weight")
    for _ in range(IRLS_ITERATIONS):
        weight = 1 / F.greatest(F.abs(F.col("label") - forecast), F.lit(ERROR_FLOOR))
        model = regression.fit(
            examples.withColumns({"features": features, "weight": weight})
        )
        weighted_terms = [
            f"{coef}D * {term}" for coef, term in zip(model.coefficients, terms)
        ]
        forecast = F.expr(" + ".join(weighted_terms)) + model.intercept
    return forecast
