"""Tests for the CSV jobs and their CLI. All feed lines, valid and invalid, are synthetic."""

import csv
import os
from datetime import datetime

import pytest

from casetide.cli import main
from casetide.jobs.report import rolling_report
from casetide.sources.feed import read_feed
from casetide.sources.published import read_statistics
from casetide.sources.tables import case_reports
from casetide.streaming.runner import settings
from tests.odd_tables import INVALID_LINES, VALID_LINES, HEADER, MUNICIPALITY_NAMES
from tests.rows import july, collect_sorted

FEED = f"""{HEADER}
2020-06-30,Amsterdam,Noord-Holland,Totaal,10,10
2020-06-30,Amsterdam,Noord-Holland,Ziekenhuisopname,2,2
2020-06-30,Amsterdam,Noord-Holland,Overleden,1,5
2020-07-01,Amsterdam,Noord-Holland,Totaal,10,30
2020-07-01,Amsterdam,Noord-Holland,Totaal,10,30
2020-07-01,Amsterdam,Noord-Holland,Overleden,-4,1
2020-07-02,Amsterdam,Noord-Holland,Totaal,,
2020-07-05,Amsterdam,Noord-Holland,Totaal,45,75
2020-07-05,Amsterdam,Noord-Holland,Ziekenhuisopname,7,9
2020-12-01,,Utrecht,Totaal,3,3
2020-12-01,,Drenthe,Totaal,4,4
"""
STATISTICS_HEADER = (
    "Date,Municipality,Province,HospitalAdmissions,HospitalAdmissionsAvg,HospitalAdmissionsStdDev,"
    "Cases,CasesAvg,CasesStdDev,Deaths,DeathsAvg,DeathsStdDev"
)
EXPECTED_STATISTICS = [
    "2020-06-29T22:00:00.000Z,Amsterdam,Noord-Holland,2,2,0,10,10,0,1,1,0",
    "2020-06-30T22:00:00.000Z,Amsterdam,Noord-Holland,0,1,1,20,15,5,-4,-1,2",
    *["2020-07-01T22:00:00.000Z,Amsterdam,Noord-Holland,0,0,0,0,10,8,0,-1,2"] * 3,
    *["2020-07-04T22:00:00.000Z,Amsterdam,Noord-Holland,7,2,2,45,18,16,0,0,1"] * 2,
    "2020-07-04T22:00:00.000Z,Amsterdam,Noord-Holland,7,2,3,45,21,18,0,-1,1",
    "2020-07-04T22:00:00.000Z,Amsterdam,Noord-Holland,7,3,3,45,22,22,0,0,0",
    *["2020-07-04T22:00:00.000Z,Amsterdam,Noord-Holland,7,7,0,45,45,0,0,0,0"] * 3,
    *["2020-11-30T22:00:00.000Z,,Drenthe,0,0,0,7,7,0,0,0,0"] * 7,
]


@pytest.fixture
def feed(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    (feed_dir / "a.csv").write_text(FEED)
    return feed_dir


@pytest.fixture
def statistics(spark, tmp_path):
    path = tmp_path / "statistics.csv"
    path.write_text("\n".join([STATISTICS_HEADER, *EXPECTED_STATISTICS]))
    return path


def read_csv_output(output_dir):
    """Return the shared header and the sorted data lines of the CSV files in a directory."""
    lines_per_file = [
        path.read_text().splitlines() for path in output_dir.glob("*.csv")
    ]
    (header,) = {lines[0] for lines in lines_per_file}
    return header, sorted(line for lines in lines_per_file for line in lines[1:])


def test_rolling_report_writes_expected_statistics(feed, tmp_path):
    main(["rolling-report", f"--input={feed}", f"--output={tmp_path}/out"])
    assert read_csv_output(tmp_path / "out") == (STATISTICS_HEADER, EXPECTED_STATISTICS)


def test_daily_export_writes_one_line_per_day(feed, tmp_path):
    main(["daily-export", f"--input={feed}", f"--output={tmp_path}/out"])
    assert read_csv_output(tmp_path / "out") == (
        "Date,Municipality,Province,HospitalAdmissions,Cases,Deaths",
        [
            "2020-06-29T22:00:00.000Z,Amsterdam,Noord-Holland,2,10,1",
            "2020-06-30T22:00:00.000Z,Amsterdam,Noord-Holland,0,20,-4",
            "2020-07-01T22:00:00.000Z,Amsterdam,Noord-Holland,0,0,0",
            "2020-07-04T22:00:00.000Z,Amsterdam,Noord-Holland,7,45,0",
            "2020-11-30T22:00:00.000Z,,Drenthe,0,7,0",
        ],
    )


def test_existing_output_is_not_overwritten(feed):
    with pytest.raises(Exception, match="already exists"):
        main(["rolling-report", f"--input={feed}", f"--output={feed}"])
    assert (feed / "a.csv").read_text() == FEED


def reorder_columns(text):
    return "\r\n".join(
        ",".join([*line.split(",")[::-1], "Extra"]) for line in text.splitlines()
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_columns_are_resolved_by_name(spark, feed, tmp_path, multiline):
    reordered_path = tmp_path / "other.csv"
    reordered_path.write_bytes(reorder_columns(FEED).encode("utf-8-sig"))
    assert collect_sorted(
        read_feed(spark, str(reordered_path), multiline)
    ) == collect_sorted(read_feed(spark, str(feed)))


@pytest.fixture
def mixed_feed(feed):
    lines = FEED.splitlines()
    (feed / "a.csv").write_text("\n".join(lines[:5]))
    (feed / "b.csv").write_text(reorder_columns("\n".join([HEADER, *lines[5:]])))
    return feed


def test_headers_are_resolved_per_file_unless_same_layout_is_set(mixed_feed, tmp_path):
    base_args = ["rolling-report", f"--input={mixed_feed}"]
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        main([*base_args, f"--output={tmp_path}/refused", "--same-layout"])
    main([*base_args, f"--output={tmp_path}/out"])
    assert read_csv_output(tmp_path / "out")[1] == EXPECTED_STATISTICS


def test_wave_report_and_load_reports_accept_mixed_column_orders(
    spark, mixed_feed, tmp_path
):
    path_args = [f"--statistics={tmp_path}/statistics", f"--output={tmp_path}/out"]
    main(["feed-to-wave-report", f"--input={mixed_feed}", *path_args])
    assert read_csv_output(tmp_path / "statistics")[1] == EXPECTED_STATISTICS
    (mixed_feed / "c.csv").write_text(
        f"Gemeentecode,{HEADER}\n363,2020-07-01,Aa,,Totaal,5,"
    )
    main(
        [
            "load-reports",
            f"--input={mixed_feed}",
            f"--output={tmp_path}/case_reports.parquet",
        ]
    )
    codes = collect_sorted(case_reports(spark, str(tmp_path)), "municipality_code")
    assert codes == [(363,)] + [(None,)] * 11


def test_mixed_layouts_support_multiline_names(spark, mixed_feed):
    (mixed_feed / "c.csv").write_text(f'{HEADER}\n2020-07-01,"A ""b""\nc",,Totaal,5,\n')
    assert ('A "b"\nc',) in collect_sorted(
        read_feed(spark, str(mixed_feed), True), "municipality"
    )


def test_invalid_municipality_code_raises(feed, tmp_path):
    (feed / "a.csv").write_text(
        f"Gemeentecode,{HEADER}\nGM0363,2020-07-01,Aa,,Totaal,5,"
    )
    with pytest.raises(Exception, match="bad code in feed row: GM0363"):
        main(["load-reports", f"--input={feed}", f"--output={tmp_path}/out"])


def test_mixed_layouts_are_split_into_partitions_regardless_of_file_name(spark, feed):
    expected = collect_sorted(read_feed(spark, str(feed)))
    (feed / "b [2] 100%+{x}.csv").write_bytes(reorder_columns(FEED).encode("utf-8-sig"))
    (feed / "c.csv").write_text(
        reorder_columns(FEED).removesuffix("Extra") + f'"{HEADER}"'
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        mixed_df = read_feed(spark, str(feed))
        assert mixed_df.rdd.getNumPartitions() > 6
        assert collect_sorted(mixed_df) == [row for row in expected for _ in range(3)]


@pytest.mark.parametrize(
    "text, fault",
    [
        (reorder_columns(FEED + INVALID_LINES[-1]), "bad cumulative in feed row"),
        (reorder_columns(FEED) + ",x", "bad cells in feed row"),
        (reorder_columns(FEED + HEADER), "repeats its header"),
        (FEED.lower(), "the feed has no column Datum"),
    ],
    ids=range(4),
)
def test_mixed_layouts_reject_invalid_input(feed, tmp_path, text, fault):
    (feed / "b [2].csv").write_text(text)
    with pytest.raises(Exception, match=fault):
        main(["rolling-report", f"--input={feed}", f"--output={tmp_path}/out"])


@pytest.mark.parametrize("header", [HEADER.replace("Type", "Soort"), HEADER.lower()])
def test_missing_column_raises(spark, feed, header):
    (feed / "a.csv").write_text(FEED.replace(HEADER, header))
    with pytest.raises(ValueError, match="no column .*Type"):
        read_feed(spark, str(feed))


@pytest.mark.parametrize("line", [line for line in INVALID_LINES if line.strip()])
def test_invalid_line_raises_despite_column_pruning(spark, feed, line):
    (feed / "a.csv").write_text(FEED + line)
    with pytest.raises(
        Exception, match="in feed row|repeats its header|MALFORMED|FAILED_READ"
    ):
        read_feed(spark, str(feed)).select("municipality").collect()


def test_failed_run_writes_no_output(spark, feed, tmp_path):
    (feed / "b.csv").write_text(f"{HEADER}\n2020-07-01,Aa,Noord,Totaal,1,NA")
    with pytest.raises(Exception, match="bad cumulative in feed row: 2020-07-01,Aa"):
        rolling_report(spark, str(feed), f"{tmp_path}/out")
    assert not list(tmp_path.glob("out/*.csv"))


def test_parses_valid_edge_case_values(spark, feed):
    (feed / "a.csv").write_text("\n".join([HEADER, *VALID_LINES]))
    assert collect_sorted(
        read_feed(spark, str(feed)), "municipality", "province", "number"
    ) == [
        (" Aa ", "", -(2**31)),
        ('"', "Noord", 0),
        ("Aa", "Noord", 1),
        ("back\\", "a,\\", None),
        ('x "y", z', "", 7),
    ]


def test_header_only_input_writes_header_only_output(feed, tmp_path):
    (feed / "a.csv").write_text(HEADER)
    main(["rolling-report", f"--input={feed}", f"--output={tmp_path}/out"])
    assert read_csv_output(tmp_path / "out") == (STATISTICS_HEADER, [])


@pytest.mark.parametrize("multiline", [False, True])
def test_names_pass_through_unchanged(spark, feed, tmp_path, multiline):
    names = {
        name or ""
        for name in MUNICIPALITY_NAMES
        if multiline or "\n" not in (name or "")
    }
    with open(feed / "a.csv", "w", newline="", encoding="utf-8") as file:
        rows = [
            HEADER.split(","),
            *[(july(1), name, name, "Totaal", 1, 1) for name in names],
        ]
        csv.writer(file, lineterminator="\n").writerows(rows)
    result_df = rolling_report(
        spark, str(feed), f"{tmp_path}/out", days=1, multiline=multiline
    )
    expected = sorted((name, name) for name in names)
    assert collect_sorted(result_df, "Municipality", "Province") == expected
    written_names = []
    for path in tmp_path.glob("out/*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            written_names += [
                (row["Municipality"], row["Province"]) for row in csv.DictReader(file)
            ]
    assert sorted(written_names) == expected


@pytest.mark.parametrize("header, code", [("Gemeentecode", 363), ("Opmerking", None)])
def test_load_reports_writes_case_reports_table(spark, feed, tmp_path, header, code):
    (feed / "a.csv").write_text(f"{header},{HEADER}\n363,2020-07-01,Aa,,Totaal,5,")
    os.utime(feed / "a.csv", (0, 1_600_000_000))
    main(
        ["load-reports", f"--input={feed}", f"--output={tmp_path}/case_reports.parquet"]
    )
    assert collect_sorted(case_reports(spark, str(tmp_path))) == [
        (july(1), "Aa", code, "", "Totaal", 5, None, datetime(2020, 9, 13, 12, 26, 40))
    ]


def test_load_statistics_recovers_report_dates(spark, statistics, tmp_path):
    main(["load-statistics", f"--statistics={statistics}", f"--output={tmp_path}/out"])
    loaded_df = spark.read.parquet(f"{tmp_path}/out")
    assert loaded_df.count() == 19
    assert {row.report_date for row in loaded_df.collect()} == {
        july(n) for n in (0, 1, 2, 5, 154)
    }


def test_arbitrary_timestamps_map_to_report_dates(spark, statistics):
    timestamps = ["2020-06-30T21:59:59Z", "2020-07-01T00:00:00+02:00"]
    statistics.write_text(
        "\n".join([STATISTICS_HEADER, *[f"{ts},,{',0' * 9}" for ts in timestamps]])
    )
    loaded_df = read_statistics(spark, str(statistics))
    assert collect_sorted(loaded_df, "report_date") == [(july(0),), (july(1),)]


def test_wave_report_uses_date_as_written_in_csv(statistics, tmp_path):
    main(["wave-report", f"--statistics={statistics}", f"--output={tmp_path}/out"])
    _, lines = read_csv_output(tmp_path / "out")
    assert len(lines) == 10
    assert lines[0].startswith("Amsterdam,1,2020-07-01,0,10,2,18,,1.0,0.301")


def test_wave_report_long_accepts_municipality_and_date_filters(statistics, tmp_path):
    filter_args = ["--municipalities", "", "Elders", "--since", "2020-11-30"]
    main(
        [
            "wave-report-long",
            f"--statistics={statistics}",
            f"--output={tmp_path}/out",
            *filter_args,
        ]
    )
    assert read_csv_output(tmp_path / "out")[1] == [
        f"2020-11-30,,Drenthe,0,0,0,0,0,0,0,{name},7"
        for name in ["Cases"] * 7 + ["CasesAvg"] * 7
    ]


def test_feed_to_wave_report_writes_both_outputs(feed, tmp_path):
    path_args = [f"--statistics={tmp_path}/statistics", f"--output={tmp_path}/out"]
    main(["feed-to-wave-report", f"--input={feed}", *path_args])
    assert read_csv_output(tmp_path / "statistics")[1] == EXPECTED_STATISTICS
    assert "Amsterdam,10,2020-07-04,45,45,45,45" in read_csv_output(tmp_path / "out")[1]


def test_query_runs_by_name(spark, odd_tables, tmp_path):
    main(
        [
            "query",
            "--name=stats_profile",
            f"--tables={odd_tables}",
            f"--output={tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 12
    with pytest.raises(SystemExit, match="choose from .*window_statistics"):
        main(
            [
                "query",
                "--name=nothing",
                f"--tables={odd_tables}",
                f"--output={tmp_path}/none",
            ]
        )


def test_query_accepts_date_override(spark, odd_tables, tmp_path):
    options = [
        f"--tables={odd_tables}",
        f"--output={tmp_path}/out",
        "--dates=2020-09-01",
    ]
    with pytest.raises(SystemExit, match="takes: first, last"):
        main(["query", "--name=backfill_window_range", *options])
    main(["query", "--name=nowcast_cases", *options])
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out"), "report_date")[-1] == (
        july(63),
    )
