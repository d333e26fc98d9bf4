"""Jobs that audit exported statistics and prepare the open-data release."""

from pyspark.sql import DataFrame, SparkSession

from casetide.operators import audit, disclosure
from casetide.sources.published import read_statistics
from casetide.sources.tables import write_table
from casetide.workspace import checkpoint


def audit_export(
    spark: SparkSession, statistics_path: str, output_path: str, multiline: bool = False
) -> DataFrame:
    """Reconcile a statistics CSV with its own daily counts, and return a per-day audit summary.

    Writes the summary to ``<output_path>/days`` and the discrepancies to ``<output_path>/findings``.
    """
    reconciled_df = checkpoint(
        audit.reconcile_lines(read_statistics(spark, statistics_path, multiline))
    )
    write_table(audit.find_discrepancies(reconciled_df), f"{output_path}/findings")
    return write_table(
        audit.summarize_audit_by_day(reconciled_df), f"{output_path}/days"
    )


def release_weekly_counts(
    reports_df: DataFrame, register_df: DataFrame, output_path: str
) -> DataFrame:
    """Write the publishable weekly counts, and return every cell with its unsuppressed total.

    Suppressed counts are null in ``<output_path>/cells``. Group totals go to ``<output_path>/totals``.
    """
    cells_df = checkpoint(disclosure.apply_cell_suppression(reports_df, register_df))
    write_table(
        cells_df.select(*disclosure.CELL_KEYS, "released"), f"{output_path}/cells"
    )
    write_table(
        disclosure.compute_publishable_totals(cells_df), f"{output_path}/totals"
    )
    return cells_df.drop("province")
