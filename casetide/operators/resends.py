"""Change detection between deliveries of the same file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.functions.measures import number
from casetide.partitioning import broadcast_if_small
from casetide.sources.deliveries import (
    validate_lines,
    get_latest_file_ids,
    get_valid_reports,
)
from casetide.workspace import checkpoint


def diff_resent_files(deliveries: DataFrame) -> DataFrame:
    """Return the totals that differ between a file's latest and previous deliveries.

    Each total sums the valid lines for one municipality, date and type, and is null if there are
    none. Reordering lines or columns is therefore not a change, and an unreadable file makes all
    of its totals null.
    """
    latest = checkpoint(get_latest_file_ids(deliveries))
    previous = checkpoint(
        get_latest_file_ids(deliveries.join(latest, "file_id", "left_anti"))
    )
    resent = latest.join(previous, "file_name", "left_semi").withColumn(
        "is_new", F.lit(True)
    )
    file_versions = broadcast_if_small(
        previous.withColumn("is_new", F.lit(False)).unionByName(resent)
    )
    is_new = F.col("is_new")
    return (
        get_valid_reports(
            validate_lines(deliveries.join(file_versions, "file_id", "left_semi"))
        )
        .join(file_versions, "file_id")
        .groupBy("file_name", "municipality", "report_date", "report_type")
        .agg(
            F.sum(F.when(~is_new, number())).alias("old_total"),
            F.sum(F.when(is_new, number())).alias("new_total"),
        )
        .filter(~F.col("old_total").eqNullSafe(F.col("new_total")))
    )
