"""Column expressions that map report types to measures and compute rates."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetide.definitions import ALERT_THRESHOLD, MEASURE_LABELS, MEASURES

RATE_BASE = 100_000


def is_measure(measure: str) -> Column:
    """Check whether a report's type matches the given measure."""
    return F.col("report_type") == MEASURE_LABELS[measure]


def measure_name() -> Column:
    """Map a report type to its measure name in the typed report table. Unknown types fail the job."""
    error_message = F.format_string("unknown report type: %s", "report_type")
    return (
        F.when(is_measure("cases"), "positive_tests")
        .when(is_measure("hospital_admissions"), "hospital_admissions")
        .when(is_measure("deaths"), "deaths")
        .otherwise(F.raise_error(error_message))
    )


def number() -> Column:
    """Return a report's count as a bigint, treating null as 0."""
    return F.coalesce("number", F.lit(0)).cast("bigint")


def count_for_measure(measure: str) -> Column:
    """Return a report's count if its type matches the measure, otherwise 0."""
    return F.when(is_measure(measure), number()).otherwise(0)


def sum_measures(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Return one aggregate per measure that sums the counts of the matching reports."""
    return [F.sum(count_for_measure(measure)).alias(measure) for measure in measures]


def sum_columns(columns: Sequence[str]) -> list[Column]:
    """Return one sum aggregate per column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient if the divisor is positive, otherwise null."""
    return F.when(divisor > 0, dividend / divisor)


def per_100k(count_col: str, population_col: str = "population") -> Column:
    """Convert a count to a rate per 100,000 inhabitants."""
    return F.col(count_col).cast("double") * RATE_BASE / F.col(population_col)


def meets_incidence_threshold(
    cases_col: str = "cases", threshold: int = ALERT_THRESHOLD
) -> Column:
    """Check whether cases reach ``threshold`` per 100,000 of ``population``, using integer math."""
    min_cases = F.expr(
        f"(population * {threshold:d}L + {RATE_BASE - 1}) div {RATE_BASE}"
    )
    return F.col(cases_col) >= min_cases


def log_count(count_col: Column | str) -> Column:
    """Return ``ln(1 + count)``, treating negative and null counts as 0."""
    return F.log1p(F.greatest(count_col, F.lit(0)))
