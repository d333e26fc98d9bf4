"""Tests for the streaming jobs, restarted after each input file. All reports are synthetic."""

import os
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from casetide.cli import main
from casetide.definitions import REPORT_SCHEMA
from casetide.operators.windows import compute_window_statistics
from casetide.sources.feed import read_feed_stream
from casetide.sources.tables import case_reports
from casetide.streaming import digest, monitors, open_days, publishing
from casetide.streaming.runner import (
    TRACK_STATE_ROWS_SETTING,
    REQUIRED_SETTINGS,
    read_report_stream,
    settings,
)
from tests.odd_tables import HEADER, make_arrow_table, make_edge_case_rows
from tests.rows import july, report, make_reports_df, table, collect_sorted


class StreamingJobDirs:
    """Input, output and checkpoint directories of a streaming job, with helpers to run it."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir()
        self.output = f"{base_dir}/output"
        self.progress = f"{base_dir}/progress"
        self.delivered = 0

    def deliver(self, rows, table_name="case_reports"):
        self.delivered += 1
        path = self.inbox / f"{self.delivered}.parquet"
        pq.write_table(make_arrow_table(table_name, rows), path)
        os.utime(path, (0, 1_600_000_000 + self.delivered))

    def run(self, job, source="reports", *options):
        path_args = [f"--output={self.output}", f"--progress={self.progress}"]
        main([job, f"--{source}={self.inbox}", *path_args, "--available-now", *options])

    def start(self, job, stream_df=None):
        stream_df = stream_df or read_report_stream(self.spark, str(self.inbox))
        query = job(stream_df, self.output, self.progress, available_now=True)
        query.awaitTermination()
        return query

    def read(self, reader, *columns):
        return collect_sorted(reader(self.spark, self.output), *columns)


@pytest.fixture
def site(spark, tmp_path):
    return StreamingJobDirs(spark, tmp_path)


# Each entry pairs the input, {day: cases}, with the windows it closes, {day: (n_days, mean)}.
MICRO_BATCHES = [
    ({1: 1, 2: 2}, {1: (1, 1)}),
    ({4: 4}, {2: (2, 1), 3: (2, 1)}),
    ({2: 100}, {}),
    (
        {20: 8},
        {**dict.fromkeys(range(4, 8), (3, 35)), 8: (2, 53), 9: (1, 4), 10: (1, 4)},
    ),
    ({2: 1000}, {}),
    ({27: 0}, dict.fromkeys(range(20, 27), (1, 8))),
]


def expected_rows_after(n_batches):
    return [
        (july(day), *stats)
        for _, closed_windows in MICRO_BATCHES[:n_batches]
        for day, stats in closed_windows.items()
    ]


def read_published_rows(site):
    return site.read(
        publishing.read_rolling_report, "window_date", "n_days", "cases_avg"
    )


def test_windows_are_emitted_once_and_late_reports_update_only_open_windows(site):
    for batch_number, (cases_by_day, _) in enumerate(MICRO_BATCHES, 1):
        lines = [
            f"x,{july(day)},A,P,Totaal,{cases}," for day, cases in cases_by_day.items()
        ]
        (site.inbox / f"{batch_number}.csv").write_text(
            "\n".join([f"Extra,{HEADER}", *lines])
        )
        site.run("stream-rolling-report", "input", f"--header=Extra,{HEADER}")
        assert read_published_rows(site) == expected_rows_after(batch_number)


def test_micro_batches_without_restart_emit_same_windows_and_evict_closed_state(
    spark, site
):
    for cases_by_day, _ in MICRO_BATCHES:
        site.deliver([report(day, cases) for day, cases in cases_by_day.items()])
    single_file_reader = spark.readStream.schema(REPORT_SCHEMA).option(
        "maxFilesPerTrigger", 1
    )
    with settings(spark, {TRACK_STATE_ROWS_SETTING: "true"}):
        query = site.start(
            publishing.start_rolling_report, single_file_reader.parquet(str(site.inbox))
        )
    assert read_published_rows(site) == expected_rows_after(len(MICRO_BATCHES))
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 7
    assert all(spark.conf.get(name, None) is None for name in REQUIRED_SETTINGS)


def test_state_rows_do_not_grow_with_municipalities_or_open_windows(
    spark, site, monkeypatch
):
    monkeypatch.setattr(open_days, "STATE_GROUPS", 4)
    cases_by_day = {1: 3, 2: -(2**31), 9: 2**20, 10: None, 11: 2**31 - 1, 30: 1}
    rows = [
        report(day, cases, f"M{i}")
        for i in range(50)
        for day, cases in cases_by_day.items()
    ]
    site.deliver(rows * 2)
    with settings(spark, {TRACK_STATE_ROWS_SETTING: "true"}):
        query = site.start(partial(publishing.start_rolling_report, lateness_days=7))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 4
    batch_rows = collect_sorted(
        compute_window_statistics(make_reports_df(spark, rows * 2))
    )
    assert site.read(publishing.read_rolling_report) == [
        row for row in batch_rows if row[1] < july(23)
    ]


def test_inactive_municipalities_in_csv_feed_are_emitted_and_evicted_from_state(
    spark, site
):
    lines = [f"{july(1)},M{i},P,Totaal,5," for i in range(20)] + [
        f"{july(30)},A,P,Totaal,1,"
    ]
    (site.inbox / "feed.csv").write_text("\n".join([HEADER, *lines]))
    feed_df = read_feed_stream(spark, str(site.inbox))
    with settings(spark, {TRACK_STATE_ROWS_SETTING: "true"}):
        query = site.start(publishing.start_rolling_report, feed_df)
    assert read_published_rows(site) == [
        (july(day), 1, 5) for day in range(1, 8) for _ in range(20)
    ]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def get_operator_output_rows(query, operator_name):
    """Return the output row count of a physical operator in the query's last micro-batch."""
    node = query._jsq.streamingQuery().lastExecution().executedPlan()
    while node.nodeName() != operator_name:
        node = node.children().head()
    metric_name = (
        "shuffleRecordsWritten" if operator_name == "Exchange" else "numOutputRows"
    )
    return node.metrics().apply(metric_name).value()


def test_windows_are_expanded_after_stateful_operator(site, monkeypatch):
    monkeypatch.setattr(open_days, "STATE_GROUPS", 2)
    site.deliver([report(day, 5, f"M{i}") for i in range(20) for day in (1, 30)])
    query = site.start(publishing.start_rolling_report)
    assert read_published_rows(site) == [
        (july(day), 1, 5) for day in range(1, 8) for _ in range(20)
    ]
    assert get_operator_output_rows(query, "FlatMapGroupsInPandasWithState") == 2


def test_allowed_lateness_keeps_windows_open(site):
    for rows in ([report(1, 1), report(3, 3)], [report(1, 10), report(4, 4)]):
        site.deliver(rows)
        site.start(partial(publishing.start_rolling_report, lateness_days=2))
    assert read_published_rows(site) == [(july(1), 1, 11)]


def test_pre_epoch_reports_are_not_dropped_as_late(site):
    day = (date(1918, 10, 1) - july(0)).days
    site.deliver([report(day, 5), report(day + 1, 7)])
    site.start(publishing.start_rolling_report)
    assert read_published_rows(site) == [(date(1918, 10, 1), 1, 5)]


@pytest.mark.parametrize("days", [7, 3])
def test_in_order_stream_matches_batch_windows(spark, site, odd_tables, days):
    rows = make_edge_case_rows()["case_reports"]
    for is_early in (True, False):
        site.deliver([row for row in rows if (row[0] < july(40)) == is_early])
        site.start(partial(publishing.start_rolling_report, days=days))
    last_date = max(row[0] for row in rows)
    batch_rows = collect_sorted(
        compute_window_statistics(case_reports(spark, odd_tables), days)
    )
    assert site.read(publishing.read_rolling_report) == [
        row for row in batch_rows if row[1] < last_date
    ]


@pytest.mark.parametrize(
    "text",
    [
        f"{HEADER}\n2020-07-01,A,P,Totaal,1,NA",
        f"{HEADER[6:]},Datum\nA,P,Totaal,1,1,2020-07-01",
    ],
)
def test_invalid_value_or_header_mismatch_fails_streaming_query(site, text):
    (site.inbox / "bad.csv").write_text(text)
    with pytest.raises(StreamingQueryException):
        site.run("stream-rolling-report", "input")


def test_weekly_totals_allow_seven_days_of_lateness(site):
    def deliver_and_read_totals(*rows):
        site.deliver(list(rows))
        site.run("stream-weekly-province-totals")
        return site.read(
            publishing.read_weekly_province_totals, "week_start", "cases", "n_reports"
        )

    # July 12 is a Sunday.
    assert deliver_and_read_totals(report(12, 1), report(19, 0)) == []
    assert deliver_and_read_totals(report(6, 10), report(20, 0)) == [(july(6), 11, 2)]
    assert deliver_and_read_totals(report(12, 100)) == [(july(6), 11, 2)]


def test_weekly_peak_is_emitted_when_last_window_closes_even_after_gap(site):
    def deliver_and_read_peaks(*rows):
        site.deliver(list(rows))
        site.run("stream-weekly-digest")
        return site.read(digest.read_weekly_peaks)

    def last_epoch_ms_before(day):
        return (july(day) - date(1970, 1, 1)).days * 86_400_000 - 1

    # The event time of the window for Monday, July 13 falls on the preceding Sunday.
    first_week_peak = ("A", july(6), 6, 6, last_epoch_ms_before(10))
    assert deliver_and_read_peaks(report(8, 4), report(10, 9), report(13, 0)) == []
    assert deliver_and_read_peaks(report(1, 99), report(40, 1)) == [
        first_week_peak,
        ("A", july(13), 6, 4, last_epoch_ms_before(14)),
    ]


def test_digest_state_rows_do_not_grow_with_windows(spark, site, monkeypatch):
    monkeypatch.setattr(open_days, "STATE_GROUPS", 2)
    site.deliver([report(day, day, f"M{i}") for i in range(20) for day in (4, 5)])
    with settings(spark, {TRACK_STATE_ROWS_SETTING: "true"}):
        query = site.start(digest.start_window_means)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    means_df = spark.read.parquet(f"{site.output}/windows").dropna()
    assert collect_sorted(means_df, "cases_avg") == [(4,)] * 20


def test_digest_state_rows_do_not_grow_with_weeks(spark, site, monkeypatch):
    monkeypatch.setattr(open_days, "STATE_GROUPS", 2)
    site.deliver([report(day, i, f"M{i}") for i in range(20) for day in (8, 16)])
    site.start(digest.start_window_means)
    with settings(spark, {TRACK_STATE_ROWS_SETTING: "true"}):
        query = digest.start_weekly_peaks(
            spark, site.output, site.progress, available_now=True
        )
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    peaks = site.read(digest.read_weekly_peaks, "week_start", "n_windows", "peak_avg")
    assert peaks == [(july(6), 6, i) for i in range(20)]


@pytest.mark.parametrize(
    "job", ["stream-latest-status", "stream-weekly-province-totals"]
)
def test_mismatched_checkpoint_and_output_dirs_are_rejected(site, job):
    site.deliver([report(1, 5)])
    site.run(job)
    for dir_option in ("progress", "output"):
        with pytest.raises(ValueError, match="is not that of the output"):
            site.run(job, "reports", f"--{dir_option}={getattr(site, dir_option)}-new")


FIRST_BATCH = [
    report(1, 5),
    report(1, 5),
    report(2, None),
    report(20, 3),
    report(3, 4, None, code=2),
]
SECOND_BATCH = [
    report(1, 5, received=40),
    report(2, None, received=40),
    report(18, 9, received=40),
]
THIRD_BATCH = [report(2, -20, received=70), report(26, 1, received=70)]
MUNICIPALITY_ROWS = [(1, "A", "P", 4_000, None), (2, "B", "P", 0, None)]


def assert_late_reports(site):
    assert site.read(
        monitors.read_late_reports, "report_date", "front_date", "missed_windows"
    ) == [
        (july(day), july(20), missed)
        for day, missed in [(1, 7), (2, 7), (2, 7), (18, 2)]
    ]


def assert_incidence_alerts(site):
    assert site.read(monitors.read_incidence_alerts) == [
        (1, july(1), date(2020, 7, 1), 10),
        (1, july(2), date(2020, 7, 1), 10),
        (1, july(20), date(2020, 8, 1), 12),
    ]
