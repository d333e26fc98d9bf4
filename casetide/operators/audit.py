"""Reconciliation of a published statistics table against its own daily counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.definitions import MEASURES, STATISTIC_COLUMNS
from casetide.functions.measures import sum_columns
from casetide.operators.corrections import DAY
from casetide.operators.windows import window_statistics
from casetide.partitioning import repartition_by_row_count

COUNT_COLUMNS = ["n_published", "n_due"]


def reconcile_lines(statistics: DataFrame) -> DataFrame:
    """Count the published and expected (``n_due``) occurrences of each distinct line per day.

    Expected lines are the window statistics recomputed from each day's maximum counts.
    """
    published = statistics.groupBy(*DAY, *STATISTIC_COLUMNS).agg(
        F.count("*").alias("n_published")
    )
    max_counts = [F.max(measure).alias(measure) for measure in MEASURES]
    daily = (
        repartition_by_row_count(published, ["municipality"], always=True)
        .groupBy(*DAY)
        .agg(*max_counts)
    )
    expected = window_statistics(daily).withColumns(
        {"report_date": F.col("date"), "n_due": F.lit(1)}
    )
    combined = published.unionByName(expected, allowMissingColumns=True)
    lines = repartition_by_row_count(combined, [*DAY, *STATISTIC_COLUMNS], always=True)
    return (
        lines.groupBy(*DAY, *STATISTIC_COLUMNS)
        .agg(*sum_columns(COUNT_COLUMNS))
        .fillna(0, COUNT_COLUMNS)
    )


def find_discrepancies(reconciled: DataFrame) -> DataFrame:
    """Return the ``missing`` and ``unexpected`` lines from ``reconcile_lines``, with counts."""
    count_diff = F.col("n_published") - F.col("n_due")
    finding = F.when(count_diff > 0, "unexpected").otherwise("missing")
    return reconciled.filter(count_diff != 0).select(
        *DAY,
        finding.alias("finding"),
        F.abs(count_diff).alias("n_lines"),
        *STATISTIC_COLUMNS
    )


def summarize_audit_by_day(reconciled: DataFrame) -> DataFrame:
    """Count published, expected and matched lines per day, and flag whether the counts agree."""
    matched = F.sum(F.least(*COUNT_COLUMNS)).alias("n_matched")
    daily = reconciled.groupBy(*DAY).agg(*sum_columns(COUNT_COLUMNS), matched)
    return daily.withColumn(
        "consistent", F.col("n_matched") == F.greatest(*COUNT_COLUMNS)
    )
