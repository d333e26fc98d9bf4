"""Read and write Parquet tables. Each input table is at ``<tables_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from casetide.definitions import DELIVERY_SCHEMA, REPORT_SCHEMA, STATISTIC_COLUMNS
from casetide.functions.cells import name_or_empty

SCHEMAS = {
    "case_reports": REPORT_SCHEMA,
    "feed_files": DELIVERY_SCHEMA,
    "stats_exports": "date_text string, municipality string, province string, "
    + ", ".join(f"{column} int" for column in STATISTIC_COLUMNS),
    "report_corrections": "correction_id bigint, issued_at timestamp_ntz, report_date date, "
    "municipality string, report_type string, number int, withdrawn boolean",
    "municipalities": "municipality_code bigint, municipality string, province string, "
    "population int, successor_code bigint",
    "municipality_borders": "municipality_code bigint, neighbour_code bigint",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without any cleaning."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def fill_null_names(rows: DataFrame) -> DataFrame:
    """Replace a null municipality or province with ``''``, which is treated as a regular key."""
    name_columns = [
        name for name in ("municipality", "province") if name in rows.columns
    ]
    return rows.withColumns({name: name_or_empty(name) for name in name_columns})


def case_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all counts reported by senders."""
    return fill_null_names(read_table(spark, tables_dir, "case_reports"))


def report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the restatements and withdrawals of totals by municipality, date and report type."""
    return fill_null_names(read_table(spark, tables_dir, "report_corrections"))


def feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw, unvalidated CSV deliveries, one file per row."""
    return read_table(spark, tables_dir, "feed_files")


def stats_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the rows of the published statistics CSV. Empty names are null."""
    return read_table(spark, tables_dir, "stats_exports")


def municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the official register of current and former municipalities."""
    return read_table(spark, tables_dir, "municipalities")


def municipality_borders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the pairs of adjacent municipalities. A pair may appear in either or both directions."""
    return read_table(spark, tables_dir, "municipality_borders")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a new directory and read it back. Fails if the path exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
