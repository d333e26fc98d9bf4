"""Early warning model for the probability that a municipality's cases rise by 50% next week."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.functions.measures import log_count
from casetide.operators.daily import aggregate_weekly_cases
from casetide.operators.trends import value_at_week_offset
from casetide.workspace import checkpoint

RIDGE_PENALTY = 1e-3


def predict_surges(
    reports: DataFrame, score_from: date, factor: float = 1.5, min_cases: int = 20
) -> DataFrame:
    """Score weeks from ``score_from`` onward with a logistic regression trained on earlier weeks.

    A week is labelled ``surged`` if the next week reaches both ``factor`` times its cases and
    ``min_cases``. Weeks whose next week is unreported are excluded from training and scoring.
    The features use no future data: this week's log cases, how far this week and the previous one
    are below the surge threshold, and the national growth rate.
    """
    weekly = checkpoint(
        aggregate_weekly_cases(reports).withColumns(
            {
                "before": value_at_week_offset("cases", -1),
                "after": value_at_week_offset("cases", 1),
            }
        )
    )
    level = log_count("cases")
    prev_level = log_count(F.coalesce("before", "cases"))
    # Safe to broadcast: one row per week.
    national = weekly.groupBy("week_start").agg(
        F.avg(level - prev_level).alias("national_growth")
    )
    threshold = F.greatest(F.col("cases") * factor, F.lit(min_cases))
    features = F.array(
        level,
        F.log1p(threshold) - level,
        F.log1p(threshold) - prev_level,
        "national_growth",
    )
    examples = (
        weekly.filter(F.col("after").isNotNull())
        .join(F.broadcast(national), "week_start")
        .withColumns(
            {
                "surged": F.col("after") >= threshold,
                "features": array_to_vector(features),
            }
        )
    )
    is_training = F.col("week_start") < score_from
    scored = _fit_and_predict(
        examples.filter(is_training), examples.filter(~is_training)
    )
    return scored.select("municipality", "week_start", "cases", "probability", "surged")


def _fit_and_predict(training: DataFrame, scoring: DataFrame) -> DataFrame:
    n_surges, n_weeks = training.agg(F.count_if("surged"), F.count("*")).first()
    if n_surges in (0, n_weeks):
        # Fitting requires both classes, so fall back to the Laplace-smoothed base rate.
        return scoring.withColumn("probability", F.lit((n_surges + 1) / (n_weeks + 2)))
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE_PENALTY, tol=1e-2, predictionCol="probability"
    )
    model = regression.fit(training.withColumn("label", F.col("surged").cast("double")))
    return model.transform(scoring)
