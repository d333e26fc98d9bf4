"""Tests for the incremental refresh job, using synthetic reports and corrections."""

from datetime import date, datetime

import pytest

from casetide.cli import main
from casetide.jobs.refresh import IncrementalStatisticsStore
from casetide.operators import corrections
from tests.odd_tables import HEADER
from tests.rows import july, report, make_reports_df, table, collect_sorted

AUGUST = date(2020, 8, 1)
SEPTEMBER = date(2020, 9, 1)


def make_corrections_df(spark, *rows):
    correction_rows = [
        (
            correction_id,
            datetime(2020, 8, 1),
            july(day),
            "A",
            "Totaal",
            number,
            number is None,
        )
        for correction_id, day, number in rows
    ]
    return table(spark, "report_corrections", correction_rows)


def test_refresh_cli_applies_corrections_and_logs_inserts(spark, tmp_path):
    (tmp_path / "feed").write_text(f"{HEADER}\n2020-07-01,A,P,Totaal,4,")
    make_corrections_df(spark, (1, 1, 9)).write.parquet(f"{tmp_path}/corrections")
    input_args = [f"--input={tmp_path}/feed", f"--corrections={tmp_path}/corrections"]
    main(["refresh", *input_args, f"--store={tmp_path}/store", f"--run-date={AUGUST}"])
    log_df = IncrementalStatisticsStore(spark, f"{tmp_path}/store").log.read()
    assert (
        collect_sorted(log_df, "run_date", "outcome", "cases")
        == [(AUGUST, "inserted", 9)] * 7
    )


def test_late_report_does_not_reprocess_history_of_other_municipalities(
    spark, tmp_path, monkeypatch
):
    store = IncrementalStatisticsStore(spark, str(tmp_path))
    original_differing_windows = corrections.differing_windows
    compared_keys = []

    def spy_differing_windows(daily_df, *args):
        compared_keys.extend(collect_sorted(daily_df, "municipality", "report_date"))
        return original_differing_windows(daily_df, *args)

    first_batch_df = make_reports_df(spark, [report(1, 5, "A"), report(1, 5, "B")])
    store.refresh(AUGUST, first_batch_df, make_corrections_df(spark))
    monkeypatch.setattr(corrections, "differing_windows", spy_differing_windows)
    second_batch_df = make_reports_df(spark, [report(2, 1, "A"), report(40, 1, "B")])
    store.refresh(SEPTEMBER, second_batch_df, make_corrections_df(spark))
    assert compared_keys == [("A", july(1)), ("A", july(2)), ("B", july(40))]
