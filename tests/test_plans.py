"""Test the catalog queries against their reference SQL and on empty tables."""

import re
import sys
from pathlib import Path

import pytest

from casetide.plans import exports
from casetide.plans.catalog import discover_queries
from tests.compare import assert_matches_sql
from tests.rows import get_physical_plan

QUERIES = discover_queries()
REFERENCE_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
} | {
    "report_layout": exports.PUBLISHED_STATISTICS_SQL,
    "stats_csv_export": exports.PUBLISHED_STATISTICS_SQL,
    "daily_csv_export": exports.PUBLISHED_DAILY_COUNTS_SQL,
}


@pytest.mark.parametrize("name", REFERENCE_STATEMENTS)
def test_query_matches_reference_sql(spark, tables_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, tables_dir), REFERENCE_STATEMENTS[name], tables_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_tables, name):
    rows = QUERIES[name](spark, empty_tables).collect()
    assert len(rows) == (12 if name in ("stats_profile", "table_profile") else 0)


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("filter_municipalities", "In(municipality"),
        ("filter_since", "GreaterThanOrEqual(date_text"),
        ("nowcast_cases", "GreaterThanOrEqual(report_date"),
        ("outbreak_episodes", "EqualTo(report_type"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, odd_tables, name, pushed):
    assert pushed in get_physical_plan(QUERIES[name](spark, odd_tables), "formatted")


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("all_measure_bands", 0),
        ("duplicate_reports", 1),
        ("multi_length_statistics", 2),
        ("admission_lag_correlation", 2),
        ("restated_windows", 3),
    ],
)
def test_query_reuses_partitioning_to_avoid_extra_shuffles(
    spark, odd_tables, name, shuffles
):
    assert (
        get_physical_plan(QUERIES[name](spark, odd_tables)).count("Exchange")
        == shuffles
    )


def test_every_query_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^### `(\w+)`", text, re.MULTILINE)) == set(QUERIES)
