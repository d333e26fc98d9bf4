"""Exact mean and population standard deviation of integers, truncated toward zero.

Truncating ``stddev_pop`` is unreliable: for 0, 0, 20, 0, 0 it can return 7.999999999999999
instead of 8. Both statistics are therefore derived from the count n, the sum and the sum of squares:

    variance_numerator = n * sum(x * x) - sum(x) * sum(x)
    stddev = the largest integer d with (n * d)^2 <= variance_numerator

Squares of small values are summed as 64-bit integers. Only squares of large values are summed as
decimals, which avoid overflow but take three times as long. The result is exact for up to 2,048
values with magnitudes up to 10^15.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGE_VALUE_THRESHOLD = 2**20
WIDE_DECIMAL_TYPE = "decimal(38, 0)"


def moment_terms(columns: Iterable[str]) -> dict[str, str]:
    """Return the SQL terms to sum for ``with_avg_and_stddev``, by alias. Columns must be bigint."""
    terms = {}
    for column in columns:
        terms[f"_{column}_total"] = column
        terms[f"_{column}_small"] = (
            f"if(abs({column}) < {LARGE_VALUE_THRESHOLD}, {column} * {column}, 0L)"
        )
        terms[f"_{column}_large"] = (
            f"if(abs({column}) >= {LARGE_VALUE_THRESHOLD}, cast({column} as {WIDE_DECIMAL_TYPE}) * {column}, null)"
        )
    return terms


def moment_sums(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each of the ``moment_terms``."""
    return [
        F.expr(f"sum({term}) as {alias}")
        for alias, term in moment_terms(columns).items()
    ]


def row_moment_sum_exprs(name: str, columns: Sequence[str]) -> list[str]:
    """Return SQL for row-wise moment sums over non-null columns, with aliases based on ``name``."""
    total_col, small_squares_col, large_squares_col = moment_terms([name])
    _, small_template, large_template = moment_terms(["{0}"]).values()
    merge_lambda = f"(so_far, x) -> coalesce({large_template.format('x')} + coalesce(so_far, 0), so_far)"
    large_sum = f"aggregate(array({', '.join(columns)}), cast(null as {WIDE_DECIMAL_TYPE}), {merge_lambda})"
    any_large = " or ".join(
        f"abs({column}) >= {LARGE_VALUE_THRESHOLD}" for column in columns
    )
    return [
        f"{' + '.join(columns)} as {total_col}",
        f"{' + '.join(map(small_template.format, columns))} as {small_squares_col}",
        f"if({any_large}, {large_sum}, null) as {large_squares_col}",
    ]


def variance_numerator_exprs(column: str, n: str) -> tuple[str, str]:
    """Return variance numerator SQL: a decimal (null without large values) and a bigint fallback."""
    total_col, small_squares_col, large_squares_col = moment_terms([column])
    decimal_expr = f"({n} * ({large_squares_col} + {small_squares_col}) - cast({total_col} as {WIDE_DECIMAL_TYPE}) * {total_col})"
    return decimal_expr, f"({n} * {small_squares_col} - {total_col} * {total_col})"


def with_avg_and_stddev(sums_df: DataFrame, count_cols: Mapping[str, str]) -> DataFrame:
    """Replace the sums of ``moment_terms`` with ``<column>_avg`` and ``<column>_stddev``.

    ``count_cols`` maps each column to the column with its value count, which must be null if there
    are no values.
    """
    numerator_exprs = {}
    root_exprs = {}
    stat_exprs = {}
    for column, n in count_cols.items():
        numerator_col = f"_{column}_spread"
        root_col = f"_{column}_root"
        numerator_exprs[numerator_col], bigint_numerator = variance_numerator_exprs(
            column, n
        )
        # The decimal numerator loses precision as a double, so the rounded root may be 1 too high.
        root_exprs[root_col] = f"bigint(sqrt({numerator_col}) / {n} + 0.5D)"
        decimal_stddev = f"{root_col} - int(cast({n} * {root_col} as {WIDE_DECIMAL_TYPE}) * ({n} * {root_col}) > {numerator_col})"
        bigint_stddev = f"floor(sqrt({bigint_numerator} div ({n} * {n})))"
        stat_exprs[f"{column}_avg"] = f"_{column}_total div {n}"
        stat_exprs[f"{column}_stddev"] = f"coalesce({decimal_stddev}, {bigint_stddev})"
    # Project in steps, as a single expression would generate code too large for the JVM to compile.
    for exprs in (numerator_exprs, root_exprs, stat_exprs):
        sums_df = sums_df.selectExpr(
            "*", *[f"{sql} as {alias}" for alias, sql in exprs.items()]
        )
    return sums_df.drop(*moment_terms(count_cols), *numerator_exprs, *root_exprs)


def sorted_array_median(array_col: str) -> Column:
    """Return the median of a sorted array column, averaging the middle two for even lengths."""
    lower_index = f"(size({array_col}) - 1) div 2"
    upper_index = f"size({array_col}) div 2"
    return F.expr(f"({array_col}[{lower_index}] + {array_col}[{upper_index}]) / 2")
