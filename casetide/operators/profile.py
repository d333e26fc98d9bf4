"""Data profiling: column statistics and category levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from casetide.functions.cells import name_or_empty
from casetide.operators.numbering import number_rows


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's type, row count, null count, minimum and maximum in a single pass."""
    profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(_get_type_name(field.dataType)).alias("kind"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(field.name)).alias("n_nulls"),
            F.min(field.name).cast("string").alias("min_value"),
            F.max(field.name).cast("string").alias("max_value"),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def index_category_levels(df: DataFrame, column: str) -> DataFrame:
    """Index a column's distinct strings from 1 in code point order, with their row counts."""
    counts = df.groupBy(name_or_empty(column)).agg(F.count("*").alias("n_rows"))
    return number_rows(counts, "level_no", [column]).select(
        column, "level_no", "n_rows"
    )


def _get_type_name(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return "text"
    return (
        "integer" if isinstance(data_type, IntegralType) else data_type.simpleString()
    )
