"""Test the nearest-neighbour search for peer municipalities against brute-force results."""

from math import hypot, log

import numpy as np
import pyarrow as pa
import pytest

from casetide.models.peers import build_incidence_curves, find_nearest_peers
from tests.rows import report, make_reports_df, table, collect_sorted


def test_small_input_returns_all_peers_and_treats_missing_or_negative_weeks_as_zero(
    spark,
):
    register_rows = [(code, "A", "P", 100_000 * (code < 4), None) for code in range(5)]
    rows = [
        report(6, 1),
        report(13, 3, code=2),
        report(6, -5, code=3),
        report(6, 1, code=4),
    ]
    curves_df = build_incidence_curves(
        make_reports_df(spark, rows), table(spark, "municipalities", register_rows)
    )
    result = collect_sorted(find_nearest_peers(curves_df))
    assert [row[:3] for row in result] == [
        (code, rank, peer)
        for code, peers in {1: (3, 2), 2: (3, 1), 3: (1, 2)}.items()
        for rank, peer in enumerate(peers, 1)
    ]
    assert [row[3] for row in result[:3]] == pytest.approx(
        [log(2), hypot(log(2), log(4)), log(4)]
    )


def test_peers_approximate_exact_nearest_neighbours_with_many_duplicate_curves(
    spark, many_partitions
):
    curves = np.random.default_rng(5).normal(size=(3_000, 30)).cumsum(axis=1)
    curves[::3] = 0
    arrow_table = pa.table(
        {"municipality_code": np.arange(len(curves)), "curve": list(curves)}
    )
    peers_pdf = find_nearest_peers(spark.createDataFrame(arrow_table)).toPandas()
    codes = peers_pdf.municipality_code
    peer_codes = peers_pdf.peer_code
    assert (
        len(peers_pdf) == len(set(zip(codes, peer_codes))) == 5 * len(curves)
        and (codes != peer_codes).all()
    )
    assert list(peers_pdf.distance) == pytest.approx(
        np.linalg.norm(curves[codes] - curves[peer_codes], axis=1)
    )
    fifth_nearest_distances = np.array(
        [np.sort(np.linalg.norm(curves - curve, axis=1))[5] for curve in curves]
    )
    assert (peers_pdf.distance <= 1.05 * fifth_nearest_distances[codes]).mean() >= 0.98
