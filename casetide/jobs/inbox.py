"""Jobs that process unvalidated deliveries, quarantining invalid input instead of failing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.operators.daily import aggregate_daily_counts
from casetide.operators.windows import window_statistics
from casetide.sources.deliveries import (
    get_accepted_reports,
    get_invalid_lines,
    validate_lines,
    compute_file_verdicts,
    get_latest_deliveries,
    get_valid_reports,
)
from casetide.sources.tables import write_table
from casetide.workspace import cached


def ingest(deliveries_df: DataFrame, output_path: str) -> DataFrame:
    """Accept or reject each file as a whole, and return the loaded rows.

    ``<output_path>/refused`` lists the files that are unreadable or contain an invalid line.
    ``<output_path>/reports`` contains the typed rows of all other files.
    """
    with cached(validate_lines(deliveries_df)) as validated_df:
        verdicts_df = compute_file_verdicts(validated_df)
        rejected_df = write_table(
            verdicts_df.filter(F.col("verdict") != "accepted"), f"{output_path}/refused"
        )
        return write_table(
            get_accepted_reports(validated_df, rejected_df), f"{output_path}/reports"
        )


def quarantine(deliveries_df: DataFrame, output_path: str) -> DataFrame:
    """Write all unreadable files and invalid lines to a table so that senders can fix them."""
    return write_table(get_invalid_lines(validate_lines(deliveries_df)), output_path)


def inbox_report(deliveries_df: DataFrame, output_path: str) -> DataFrame:
    """Compute window statistics from the valid lines in the latest delivery of each file.

    Writes the result to ``<output_path>/statistics`` and invalid input to ``<output_path>/quarantine``.
    """
    with cached(validate_lines(get_latest_deliveries(deliveries_df))) as validated_df:
        write_table(get_invalid_lines(validated_df), f"{output_path}/quarantine")
        statistics_df = window_statistics(
            aggregate_daily_counts(get_valid_reports(validated_df))
        )
        return write_table(statistics_df, f"{output_path}/statistics")
