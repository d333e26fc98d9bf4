from itertools import accumulate

import pytest

from casetide.models.batching import map_series
from casetide.streaming.runner import settings
from tests.rows import collect_sorted

LENGTHS = {("", 0): 1, ("", 1): 9, ("a", 1): 4, ("a", 2): 2, ("b", 2): 1, ("c", 2): 23}


@pytest.mark.parametrize("batch_rows", [1, 4, 1_000])
def test_series_are_complete_and_ordered_across_batch_boundaries(spark, batch_rows):
    rows = [
        (*key, step, 2 * step)
        for key, n in LENGTHS.items()
        for step in reversed(range(n))
    ]
    series_df = spark.createDataFrame(
        rows, "name string, part int, step long, value long"
    )
    totals_df = map_series(
        series_df,
        ["name", "part"],
        lambda _, values: (values.cumsum()[1:],),
        "total long",
    )
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        assert collect_sorted(totals_df) == [
            (*key, total)
            for key, n in LENGTHS.items()
            for total in accumulate(range(2, 2 * n, 2))
        ]
