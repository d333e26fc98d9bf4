"""Sequential per-municipality time series models that built-in aggregates cannot express.

Spark aggregates the reports and passes each municipality's daily or weekly series to a task as
Arrow columns. Series length is bounded by the date range, regardless of the number of reports.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from casetide.functions.measures import log_count
from casetide.models.batching import map_series
from casetide.operators.daily import aggregate_daily_cases, aggregate_weekly_cases

# Relative probability that an infection is confirmed 0, 1, 2, ... days later.
TEST_DELAY_WEIGHTS = (0, 0, 1, 2, 3, 4, 3, 2, 1)


def smooth_level_and_trend(
    reports: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Estimate the level and trend of daily cases with Holt's exponential smoothing.

    Across unreported days, the level is extrapolated and the trend is held constant.
    """

    def smooth(dates: np.ndarray, cases: np.ndarray) -> tuple[np.ndarray, ...]:
        levels, trends = [float(cases[0])], [0.0]
        for gap, observed in zip(
            np.diff(dates).astype(int).tolist(), cases[1:].tolist()
        ):
            expected = levels[-1] + gap * trends[-1]
            correction = level_weight * (observed - expected)
            levels.append(expected + correction)
            trends.append(trends[-1] + trend_weight * correction)
        return dates, cases, np.array(levels), np.array(trends)

    schema = (
        "report_date date, cases bigint, smoothed_level double, smoothed_trend double"
    )
    return map_series(aggregate_daily_cases(reports), ["municipality"], smooth, schema)


def back_project_infections(
    reports: DataFrame,
    delay_weights: Sequence[int] = TEST_DELAY_WEIGHTS,
    iterations: int = 10,
) -> DataFrame:
    """Estimate daily infections by Richardson-Lucy deconvolution of cases with the test delay.

    Unreported days are treated as missing, not zero. Only dates that could have contributed to a
    reported day's cases get an estimate.
    """
    delay_pmf = np.array(delay_weights) / sum(delay_weights)
    max_delay = len(delay_pmf) - 1

    def deconvolve(dates: np.ndarray, cases: np.ndarray) -> tuple[np.ndarray, ...]:
        # Days more than the maximum delay apart share no infections, so compress longer gaps.
        positions = np.append(
            0, np.cumsum(np.minimum(np.diff(dates).astype(int), max_delay + 1))
        )

        def back_project(daily_values: np.ndarray) -> np.ndarray:
            return np.convolve(np.bincount(positions, daily_values), delay_pmf[::-1])

        sensitivity = back_project(np.ones(len(positions)))
        support = np.flatnonzero(sensitivity)
        infections = (sensitivity > 0).astype(float)
        observed = np.maximum(cases, 0)
        for _ in range(iterations):
            expected = np.convolve(infections, delay_pmf, "valid")[positions]
            ratio = np.divide(
                observed, expected, out=np.zeros(len(positions)), where=expected > 0
            )
            infections[support] *= back_project(ratio)[support] / sensitivity[support]
        next_report = np.searchsorted(positions, support - max_delay)
        days_before = positions[next_report] - (support - max_delay)
        return dates[next_report] - days_before, infections[support]

    schema = "infection_date date, infections double"
    return map_series(
        aggregate_daily_cases(reports), ["municipality"], deconvolve, schema
    )


def segment_waves(reports: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Split each municipality's weekly log cases into piecewise-constant segments.

    The changepoints minimize squared error plus ``penalty`` per segment, and are found exactly by
    optimal partitioning (Jackson et al., 2005).
    """

    def find_segments(weeks: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
        # The sum of squares is the same for every segmentation, so it is omitted from the costs.
        prefix_sums = np.append(0.0, np.cumsum(values))
        min_cost = np.zeros(len(prefix_sums))
        last_changepoint = np.zeros(len(prefix_sums), int)
        for end in range(1, len(prefix_sums)):
            costs = min_cost[:end] - (
                prefix_sums[end] - prefix_sums[:end]
            ) ** 2 / np.arange(end, 0, -1)
            last_changepoint[end] = costs.argmin()
            min_cost[end] = costs[last_changepoint[end]] + penalty
        boundaries = [len(values)]
        while boundaries[0]:
            boundaries.insert(0, last_changepoint[boundaries[0]])
        starts = np.array(boundaries[:-1])
        ends = np.array(boundaries[1:])
        segment_numbers = np.arange(1, len(boundaries), dtype=np.int32)
        lengths = ends - starts
        means = np.add.reduceat(values, starts) / lengths
        return segment_numbers, weeks[starts], weeks[ends - 1], lengths, means

    weekly = aggregate_weekly_cases(reports).withColumn("cases", log_count("cases"))
    schema = "segment_no int, first_week date, last_week date, n_weeks long, mean_log_cases double"
    return map_series(weekly, ["municipality"], find_segments, schema)
