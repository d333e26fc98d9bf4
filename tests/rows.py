"""Test helpers for building case reports and inspecting results."""

from contextlib import redirect_stdout
from datetime import date, datetime, time, timedelta
from io import StringIO

from pyspark.sql import DataFrame, SparkSession

from casetide.sources.tables import SCHEMAS, fill_null_names
from tests.odd_tables import make_arrow_table


def july(day: int) -> date:
    """Return a date in July 2020 (day 1 is a Wednesday); 0 and 32 roll into the adjacent months."""
    return date(2020, 6, 30) + timedelta(day)


def report(
    day: int,
    count: int | None,
    name: str | None = "A",
    label: str = "Totaal",
    province: str | None = "P",
    code: int | None = 1,
    received: int | None = None,
) -> tuple:
    received_at = datetime.combine(
        july(day if received is None else received), time(12)
    )
    return july(day), name, code, province, label, count, None, received_at


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return fill_null_names(
        spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])
    )


def make_reports_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, "case_reports", rows)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = df.select(*columns or "*").collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as printed by ``explain``, with the final operator first."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
