"""Tests for the jobs that read the inbox directory, using synthetic valid and malformed files."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from casetide.cli import main
from casetide.sources.deliveries import (
    LINES_PER_CHUNK,
    get_invalid_lines,
    validate_lines,
    compute_file_verdicts,
    get_valid_reports,
)
from casetide.sources.inbox import list_batch_files, read_inbox
from casetide.sources.tables import feed_files
from casetide.streaming.ledger import read_ledger, read_loaded_reports
from casetide.streaming.runner import settings
from tests.odd_tables import INVALID_LINES, HEADER
from tests.rows import july, get_physical_plan, table, collect_sorted

FILES = {
    "monday/north.csv": f"{HEADER}\n2020-07-01,Aa,Noord,Totaal,100,100\n",
    "monday/south.csv": "Aantal,Type,Datum,Gemeentenaam,Provincienaam,AantalCumulatief\r\n"
    '3,Overleden,2020-07-01,"Bee, ""Zuid""",,\r\n\r\n1.5,Totaal,2020-07-02,Bee,,\r\n',
    "monday/west.csv": HEADER.replace(",", ";"),
    "monday/east + 100%.csv": "",
    "tuesday/north.csv": f"{HEADER}\n2020-07-01,Aa,Noord,Totaal,10,10",
}


@pytest.fixture
def inbox(spark, tmp_path):
    for offset_seconds, (name, text) in enumerate(FILES.items()):
        path = tmp_path / "inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        os.utime(path, (0, 1_600_000_000 + offset_seconds))
    return tmp_path / "inbox"


def test_read_inbox_returns_one_delivery_per_file(spark, inbox):
    deliveries = collect_sorted(
        read_inbox(spark, str(inbox)), "received_at", "file_name", "csv_text"
    )
    assert deliveries == [
        (datetime(2020, 9, 13, 12, 26, 40 + offset_seconds), name.split("/")[1], text)
        for offset_seconds, (name, text) in enumerate(FILES.items())
    ]


def test_ingest_accepts_or_rejects_whole_files(spark, inbox, tmp_path):
    main(["ingest", f"--inbox={inbox}", f"--output={tmp_path}/out"])
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/reports").drop("file_id")
    ) == [
        (july(1), "Aa", "Noord", "positive_tests", number, number)
        for number in (10, 100)
    ]
    refused_df = spark.read.parquet(f"{tmp_path}/out/refused")
    assert collect_sorted(
        refused_df, "file_name", "verdict", "n_lines", "n_invalid"
    ) == [
        ("east + 100%.csv", "unreadable", None, None),
        ("south.csv", "refused", 2, 1),
        ("west.csv", "unreadable", None, None),
    ]


def test_quarantine_counts_blank_lines_in_line_numbers_and_preserves_raw_text(
    spark, inbox, tmp_path
):
    main(["quarantine", f"--inbox={inbox}", f"--output={tmp_path}/out"])
    quarantined_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_sorted(quarantined_df, "file_name", "line_no", "reason", "line") == [
        ("east + 100%.csv", 1, "header", None),
        ("south.csv", 4, "number", "1.5,Totaal,2020-07-02,Bee,,"),
        ("west.csv", 1, "header", None),
    ]


def test_invalid_lines_report_first_validation_error(spark):
    delivery = (1, "a.csv", datetime(2020, 7, 1), "\n".join([HEADER, *INVALID_LINES]))
    validated_df = validate_lines(table(spark, "feed_files", [delivery]))
    errors = collect_sorted(get_invalid_lines(validated_df), "line_no", "reason")
    assert [reason for _, reason in errors] == (
        ["cells"] * 3 + ["date"] * 6 + ["type"] * 3 + ["number", "cumulative"] * 7
    )


def test_large_file_is_split_across_partitions_and_preserves_line_numbers(
    spark, many_partitions
):
    lines = [HEADER] + [
        f"2020-07-01,Aa,Noord,Totaal,{n}," for n in range(2, 8 * LINES_PER_CHUNK + 1)
    ]
    invalid_line_nos = [2, LINES_PER_CHUNK, LINES_PER_CHUNK + 1, len(lines)]
    for line_no in invalid_line_nos:
        lines[line_no - 1] = "damaged"
    text = "\r\n".join(lines)
    csv_texts = [text, text.lower(), text[: text.index("\r\n2020")]]
    files = [
        (file_id, "a.csv", datetime(2020, 7, 1), csv_text)
        for file_id, csv_text in enumerate(csv_texts)
    ]
    validated_df = validate_lines(table(spark, "feed_files", files))
    assert collect_sorted(get_invalid_lines(validated_df), "file_id", "line_no") == [
        *[(0, line_no) for line_no in invalid_line_nos],
        (1, 1),
        (2, 2),
    ]
    assert collect_sorted(
        compute_file_verdicts(validated_df), "file_id", "verdict", "n_lines"
    ) == [
        (0, "refused", len(lines) - 1),
        (1, "unreadable", None),
        (2, "refused", 1),
    ]
    assert (
        get_valid_reports(validated_df)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 2
    )


def test_inbox_report_uses_latest_delivery_and_valid_lines_of_invalid_file(
    spark, inbox, tmp_path
):
    main(["inbox-report", f"--inbox={inbox}", f"--output={tmp_path}/out"])
    statistics_df = spark.read.parquet(f"{tmp_path}/out/statistics")
    assert collect_sorted(statistics_df, "municipality", "cases", "deaths") == (
        [("Aa", 10, 0)] * 7 + [('Bee, "Zuid"', 0, 3)] * 7
    )
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 3


def test_inbox_stream_loads_each_file_exactly_once(spark, inbox, tmp_path):
    output_dir = f"{tmp_path}/out"
    stream_args = [
        "stream-feed-ledger",
        f"--inbox={inbox}",
        f"--output={output_dir}",
        "--available-now",
    ]
    main([*stream_args, f"--progress={tmp_path}/progress"])
    (inbox / "late.csv").write_text(f"{HEADER}\n2020-07-03,Aa,Noord,Totaal,1,")
    main([*stream_args, f"--progress={tmp_path}/progress"])
    verdicts = [
        verdict
        for (verdict,) in collect_sorted(read_ledger(spark, output_dir), "verdict")
    ]
    assert verdicts == ["accepted"] * 3 + ["refused"] + ["unreadable"] * 2
    assert collect_sorted(read_loaded_reports(spark, output_dir), "number") == [
        (1,),
        (10,),
        (100,),
    ]


def test_micro_batch_lists_only_its_own_files_and_validates_empty_files(
    spark, tmp_path
):
    dirs = {name: tmp_path / name for name in ("inbox", "output", "progress")}
    dirs["inbox"].mkdir()
    options = [f"--{name}={path}" for name, path in dirs.items()]
    with settings(spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}):
        for batch_id, (name, text) in enumerate(
            [("a + 1%.csv", HEADER), ("b é.csv", "")]
        ):
            (dirs["inbox"] / name).write_text(text)
            main(["stream-feed-ledger", *options, "--available-now"])
            batch_files_df = list_batch_files(spark, dirs["progress"], batch_id)
            assert collect_sorted(batch_files_df, "file_name") == [(name,)]
    assert collect_sorted(
        read_ledger(spark, dirs["output"]), "file_name", "verdict"
    ) == [
        ("a + 1%.csv", "accepted"),
        ("b é.csv", "unreadable"),
    ]


def test_validate_lines_scans_source_once(spark, odd_tables):
    assert (
        get_physical_plan(validate_lines(feed_files(spark, odd_tables))).count(
            "FileScan"
        )
        == 1
    )
