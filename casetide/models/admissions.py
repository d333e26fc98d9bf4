"""Linear regression of weekly hospital admissions on current and previous-week cases."""

from itertools import combinations_with_replacement

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.operators.daily import aggregate_weekly_counts
from casetide.operators.trends import value_at_week_offset

# u: current-week cases, v: previous-week cases, y: current-week admissions.
REGRESSION_VARIABLES = {"u": "cases", "v": "previous_cases", "y": "hospital_admissions"}
FIT_COLUMNS = ["intercept", "coef_cases", "coef_previous", "r_squared"]


def fit_admissions_regression(reports: DataFrame, min_weeks: int = 20) -> DataFrame:
    """Fit a least-squares regression per province on weekly municipality counts.

    Spark aggregates each province to ten exact sums, from which the normal equations are solved in
    integer arithmetic. Collinearity is therefore detected exactly, without a numerical tolerance.
    The fit columns are null if the solution is not unique.
    """

    def solve_normal_equations(sums: dict[str, int]) -> list[float | None]:
        n = sums["n"]
        uu, uv, vv, uy, vy, yy = (
            n * sums[a + b] - sums[a] * sums[b]
            for a, b in ("uu", "uv", "vv", "uy", "vy", "yy")
        )
        determinant = uu * vv - uv * uv
        if determinant == 0:
            return [None] * 4
        numerator_u = uy * vv - vy * uv
        numerator_v = vy * uu - uy * uv
        return [
            (
                sums["y"] * determinant
                - numerator_u * sums["u"]
                - numerator_v * sums["v"]
            )
            / (n * determinant),
            numerator_u / determinant,
            numerator_v / determinant,
            (numerator_u * uy + numerator_v * vy) / (determinant * yy) if yy else None,
        ]

    @F.pandas_udf(", ".join(f"{column} double" for column in FIT_COLUMNS))
    def fit(province_sums: pd.DataFrame) -> pd.DataFrame:
        rows = province_sums.to_dict("records")
        fits = [
            solve_normal_equations({name: int(total) for name, total in row.items()})
            for row in rows
        ]
        return pd.DataFrame(fits, columns=FIT_COLUMNS, dtype=float)

    keys = ["province", "municipality"]
    terms = {
        name: F.col(column).cast("decimal(38, 0)")
        for name, column in REGRESSION_VARIABLES.items()
    }
    terms |= {
        a + b: terms[a] * terms[b]
        for a, b in combinations_with_replacement(REGRESSION_VARIABLES, 2)
    }
    sum_exprs = [F.sum(term).alias(name) for name, term in terms.items()]
    return (
        aggregate_weekly_counts(reports, keys, ["hospital_admissions", "cases"])
        .withColumn("previous_cases", value_at_week_offset("cases", -1, keys))
        .where(F.col("previous_cases").isNotNull())
        .groupBy("province")
        .agg(F.count("*").alias("n"), *sum_exprs)
        .where(F.col("n") >= min_weeks)
        .withColumn("fit", fit(F.struct("n", *terms)))
        .select("province", F.col("n").alias("n_weeks"), "fit.*")
    )
