"""Tests for the export audit and cell suppression. The test rows and their errors are synthetic."""

from random import Random

from casetide.cli import main
from casetide.operators.disclosure import (
    SERIES_KEYS,
    WEEK_KEYS,
    compute_publishable_totals,
    apply_cell_suppression,
)
from casetide.sources.tables import case_reports, municipalities
from tests.rows import july, report, make_reports_df, table, collect_sorted
from tests.test_report_jobs import EXPECTED_STATISTICS, STATISTICS_HEADER


def test_audit_detects_missing_duplicate_and_mismatched_rows(spark, tmp_path):
    lines = [
        EXPECTED_STATISTICS[0],
        EXPECTED_STATISTICS[0],
        EXPECTED_STATISTICS[1].replace(",15,", ",16,"),
        *EXPECTED_STATISTICS[3:],
    ]
    (tmp_path / "export.csv").write_text("\n".join([STATISTICS_HEADER, *lines]))
    main(
        [
            "audit-export",
            f"--statistics={tmp_path}/export.csv",
            f"--output={tmp_path}/out",
        ]
    )
    assert [
        row[1:] for row in collect_sorted(spark.read.parquet(f"{tmp_path}/out/days"))
    ] == [
        (july(154), 7, 7, 7, True),
        (july(0), 2, 1, 1, False),
        (july(1), 1, 1, 0, False),
        (july(2), 2, 3, 2, False),
        (july(5), 7, 7, 7, True),
    ]
    findings_df = spark.read.parquet(f"{tmp_path}/out/findings")
    assert collect_sorted(
        findings_df, "report_date", "finding", "n_lines", "cases_avg"
    ) == [
        (july(0), "unexpected", 1, 10),
        (july(1), "missing", 1, 15),
        (july(1), "unexpected", 1, 16),
        (july(2), "missing", 1, 10),
    ]


def assert_minimal_suppression(result_df):
    cells = result_df.toPandas().assign(hidden=lambda pdf: pdf.status != "shown")
    assert not cells.duplicated([*SERIES_KEYS, "week_start"]).any()
    assert ((cells.status == "small") == cells.total.between(1, 4)).all()
    assert (cells.released.isna() == cells.hidden).all()
    is_mask_required = False
    for group_keys in (SERIES_KEYS, WEEK_KEYS):
        n_cells, n_suppressed = (
            cells.groupby(group_keys).hidden.transform(agg) for agg in ("size", "sum")
        )
        assert not ((n_cells > 1) & (n_suppressed == 1)).any()
        is_mask_required |= n_suppressed == 2
    assert (
        is_mask_required[cells.status == "masked"].all()
        and (cells.status == "masked").any()
    )


def test_cell_suppression_protects_sample_data(spark, sample_tables):
    input_dfs = case_reports(spark, sample_tables), municipalities(spark, sample_tables)
    assert_minimal_suppression(apply_cell_suppression(*input_dfs))


def test_cell_suppression_protects_sparse_provinces_of_varying_size(
    spark, many_partitions
):
    rng = Random(4)
    register_rows = [
        (code, "A", f"P{rng.randrange(1 + code // 3)}", 1, None) for code in range(900)
    ]
    rows = [
        report(7 * week, rng.choices([2, 0, -1, 9], [1, 1, 1, 9])[0], code=code)
        for code in range(900)
        for week in rng.sample(range(7), rng.randint(1, 4))
    ]
    input_dfs = make_reports_df(spark, rows), table(
        spark, "municipalities", register_rows
    )
    assert_minimal_suppression(apply_cell_suppression(*input_dfs))


def test_total_of_single_suppressed_cell_is_not_published(spark):
    register_df = table(
        spark, "municipalities", [(code, "A", "P", 1, None) for code in (1, 2, 3)]
    )
    reports_df = make_reports_df(
        spark, [report(6, 4), report(12, 5, code=2), report(13, 8, code=3)]
    )
    assert collect_sorted(
        compute_publishable_totals(apply_cell_suppression(reports_df, register_df))
    ) == [
        (3, "Totaal", None, None, 8),
        (None, "Totaal", "P", july(6), 9),
        (None, "Totaal", "P", july(13), 8),
    ]


def test_weekly_release_omits_raw_total_column(spark, odd_tables, tmp_path):
    main(["weekly-release", f"--tables={odd_tables}", f"--output={tmp_path}/out"])
    columns = spark.read.parquet(f"{tmp_path}/out/cells").columns
    assert columns == ["municipality_code", "report_type", "week_start", "released"]
