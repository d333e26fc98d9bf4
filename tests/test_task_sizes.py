"""Tests that large inputs get more partitions instead of larger ones. All reports are synthetic."""

import re

import pytest

from casetide import partitioning
from casetide.jobs.report import rolling_report
from casetide.operators import audit
from casetide.operators.daily import aggregate_daily_counts
from casetide.operators.timeliness import daily_count_history
from casetide.operators.windows import compute_window_statistics, window_statistics
from casetide.plans import exports, maintenance, quality
from casetide.sources import published
from casetide.sources.feed import read_feed
from casetide.sources.tables import case_reports, write_table
from casetide.streaming.runner import settings
from tests.compare import assert_matches_sql
from tests.odd_tables import HEADER, write_tables
from tests.rows import get_physical_plan, report, collect_sorted

REPORTS = [report(day, day * i, f"M{i}") for i in range(10) for day in range(1, 61)]


@pytest.fixture
def n_tasks(spark, monkeypatch):
    """Lower ``TASK_ROWS`` so ``REPORTS`` counts as large, and return its minimum task count."""
    min_tasks = max(spark.sparkContext.defaultParallelism, 8) + 2
    monkeypatch.setattr(partitioning, "TASK_ROWS", len(REPORTS) // min_tasks)
    return min_tasks


@pytest.fixture
def tables(tmp_path):
    return write_tables(tmp_path, {"case_reports": REPORTS})


@pytest.fixture
def reports(spark, tables):
    return case_reports(spark, tables)


def get_last_shuffle_partition_count(df):
    """Return the partition count of the last hash shuffle in the physical plan."""
    return int(
        re.search(r"Exchange hashpartitioning\(.*?, (\d+)\)", get_physical_plan(df))[1]
    )


def test_audit_reconciliation_has_bounded_task_sizes(reports, tmp_path, n_tasks):
    lines_df = window_statistics(aggregate_daily_counts(reports)).withColumnRenamed(
        "date", "report_date"
    )
    reconciled_df = audit.reconcile_lines(write_table(lines_df, f"{tmp_path}/lines"))
    assert get_last_shuffle_partition_count(reconciled_df) >= n_tasks
    assert collect_sorted(
        audit.summarize_audit_by_day(reconciled_df), "consistent"
    ) == [(True,)] * len(REPORTS)


def test_point_in_time_statistics_have_bounded_task_sizes(spark, tables, n_tasks):
    result_df = maintenance.statistics_as_known(spark, tables)
    assert get_last_shuffle_partition_count(result_df) >= n_tasks
    assert_matches_sql(result_df, maintenance.STATISTICS_AS_KNOWN_SQL, tables)


def assert_task_sizes_bounded(df, n_tasks):
    """Assert that no aggregate runs on a whole input split and all shuffles have enough tasks."""
    plan = get_physical_plan(df)
    shuffles = re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\), (\w+)", plan)
    assert shuffles and all(
        int(n) >= n_tasks and origin == "REPARTITION_BY_NUM" for n, origin in shuffles
    )
    assert "Aggregate" not in plan.split("Exchange")[-1]


def test_history_aggregation_and_versioning_have_bounded_task_sizes(
    reports, tables, n_tasks
):
    history_df = daily_count_history(reports)
    assert_task_sizes_bounded(history_df, n_tasks)
    assert_matches_sql(history_df, maintenance.DAILY_COUNT_HISTORY_SQL, tables)


def test_restated_windows_have_no_join_and_bounded_task_sizes(spark, tables, n_tasks):
    result_df = maintenance.restated_windows(spark, tables)
    assert get_last_shuffle_partition_count(
        result_df
    ) >= n_tasks and "Join" not in get_physical_plan(result_df)


def test_duplicates_are_counted_across_blocks_with_bounded_task_sizes(
    spark, tmp_path, n_tasks, monkeypatch
):
    monkeypatch.setattr(partitioning, "FOLD_ROWS", 1)
    monkeypatch.setattr(partitioning, "TASK_ROWS", 21_000 // n_tasks)
    duplicates = [report(1, None, None, received=1 + i % 9) for i in range(21_000)]
    tables = write_tables(
        tmp_path, {"case_reports": REPORTS + duplicates + REPORTS[:3]}
    )
    result_df = quality.duplicate_reports(spark, tables)
    assert get_last_shuffle_partition_count(result_df) >= n_tasks
    assert "HashAggregate" not in get_physical_plan(result_df).split("Exchange")[-1]
    assert_matches_sql(result_df, quality.DUPLICATE_REPORTS_SQL, tables)


@pytest.fixture
def feed(tmp_path):
    lines = [
        f"{row[0]},{row[1]},A province with a long name,Totaal,{row[5]},"
        for row in REPORTS
    ]
    (tmp_path / "feed.csv").write_text("\n".join([HEADER, *lines]))
    return f"{tmp_path}/feed.csv"


def test_statistics_for_large_csv_feed_use_two_shuffles(spark, feed, n_tasks):
    result_df = compute_window_statistics(read_feed(spark, feed, same_layout=True))
    assert (
        get_last_shuffle_partition_count(result_df) >= n_tasks
        and get_physical_plan(result_df).count("Exchange") == 2
    )


def test_small_files_are_packed_into_partitions_without_join(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    n_files = 4 * n_cores
    csv_templates = [
        f"\ufeff{HEADER}\r\n\r\n2020-07-01,A,P,Totaal,{{}},",
        f"X,{HEADER}\rx,2020-07-01,A,P,Totaal,{{}},\n",
    ]
    for i in range(n_files):
        (tmp_path / f"{i}.csv").write_bytes(csv_templates[i % 2].format(i).encode())
    (tmp_path / "blank.csv").write_text(" \n\n")
    with settings(spark, {"spark.sql.files.openCostInBytes": "128m"}):
        result_df = read_feed(spark, str(tmp_path))
        assert (
            "Join" not in get_physical_plan(result_df)
            and result_df.rdd.getNumPartitions() <= 3 * n_cores
        )
        assert collect_sorted(result_df, "number") == [(i,) for i in range(n_files)]


@pytest.mark.parametrize("multiline", [False, True])
def test_small_and_large_files_are_each_read_once(spark, feed, tmp_path, multiline):
    (tmp_path / "small.csv").write_text(f"X,{HEADER}\nx,2020-07-01,A,P,Totaal,-1,")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        numbers = collect_sorted(read_feed(spark, str(tmp_path), multiline), "number")
    assert numbers == sorted([(-1,), *[(row[5],) for row in REPORTS]])


def test_report_layout_has_bounded_task_sizes(spark, tables, n_tasks):
    result_df = exports.report_layout(spark, tables)
    assert (
        get_last_shuffle_partition_count(result_df) >= n_tasks
        and get_physical_plan(result_df).count("Exchange") == 2
    )
    assert_matches_sql(result_df, exports.PUBLISHED_STATISTICS_SQL, tables)


def test_report_layout_daily_aggregation_has_bounded_task_sizes(
    spark, odd_tables, monkeypatch
):
    n_tasks = spark.sparkContext.defaultParallelism + 2
    n_reports = case_reports(spark, odd_tables).count()
    monkeypatch.setattr(partitioning, "TASK_ROWS", n_reports // n_tasks)
    result_df = exports.report_layout(spark, odd_tables)
    assert_task_sizes_bounded(result_df, n_tasks)
    assert_matches_sql(result_df, exports.PUBLISHED_STATISTICS_SQL, odd_tables)


def test_rolling_report_write_has_bounded_task_sizes(
    spark, feed, tables, n_tasks, monkeypatch
):
    original_write_csv = published.write_csv

    def assert_and_write(df, path):
        assert get_last_shuffle_partition_count(df) >= n_tasks
        original_write_csv(df, path)

    monkeypatch.setattr(published, "write_csv", assert_and_write)
    result_df = rolling_report(spark, feed, f"{tables}/out").drop("Province")
    assert collect_sorted(result_df) == collect_sorted(
        exports.report_layout(spark, tables).drop("Province")
    )


def test_rolling_report_daily_aggregation_has_bounded_task_sizes(
    spark, feed, tmp_path, n_tasks, monkeypatch
):
    original_write_csv = published.write_csv

    def assert_and_write(df, path):
        assert_task_sizes_bounded(df, n_tasks)
        original_write_csv(df, path)

    monkeypatch.setattr(published, "write_csv", assert_and_write)
    assert rolling_report(spark, feed, f"{tmp_path}/out").count() == 10 * 66
