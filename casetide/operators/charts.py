"""Chart-ready tables from published statistics.

Filters are applied to the raw ``exports`` to allow predicate pushdown. All other transformations
take ``statistics`` as returned by ``parse_exported_statistics``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.definitions import CHART_MUNICIPALITIES, MEASURES, SECOND_WAVE_START
from casetide.operators.numbering import number_rows
from casetide.sources.published import STATISTICS_HEADERS, parse_exported_statistics

PLOT_COLUMNS = ("cases", "cases_avg", "band_low", "band_high")


def only_municipalities(exports: DataFrame, names: Sequence[str]) -> DataFrame:
    """Filter rows by exact municipality name; ``''`` also matches null names."""
    name_col = F.col("municipality")
    return exports.filter(
        name_col.isin(*names) | (name_col.isNull() & F.lit("" in names))
    )


def only_since(exports: DataFrame, since: date) -> DataFrame:
    """Keep rows with a chart date on or after ``since``. Their windows still cover earlier days."""
    return exports.filter(F.col("date_text") >= since.isoformat())


def with_deviation_band(statistics: DataFrame, measure: str = "cases") -> DataFrame:
    """Add ``band_low`` and ``band_high``, one standard deviation from the mean, not clamped at 0."""
    mean = F.col(f"{measure}_avg")
    stddev = F.col(f"{measure}_stddev")
    return statistics.withColumns(
        {"band_low": mean - stddev, "band_high": mean + stddev}
    )


def with_log_scale(
    points: DataFrame, columns: Sequence[str] = PLOT_COLUMNS
) -> DataFrame:
    """Add ``log_<column>``, the base-10 logarithm, which is null for non-positive values."""
    return points.withColumns({f"log_{column}": F.log10(column) for column in columns})


def build_chart_points(statistics: DataFrame) -> DataFrame:
    """Return each row's daily cases, moving average and standard deviation band."""
    return with_deviation_band(statistics).select(
        "municipality", "chart_date", *PLOT_COLUMNS
    )


def build_facet_series(statistics: DataFrame) -> DataFrame:
    """Build one series of chart points per municipality, with ``point_no`` in plotting order."""
    sort_keys = ["chart_date", "cases", "cases_avg", "band_high"]
    points = number_rows(
        build_chart_points(statistics), "point_no", sort_keys, ["municipality"]
    )
    return points.select("municipality", "point_no", "chart_date", *PLOT_COLUMNS)


def unpivot_measurements(
    statistics: DataFrame, columns: Sequence[str] = ("cases", "cases_avg")
) -> DataFrame:
    """Unpivot ``columns`` to long format, with each column's CSV header in ``measurement``."""
    id_cols = [
        name for name in statistics.columns if name not in (*columns, "report_date")
    ]
    value_cols = [F.col(column).alias(STATISTICS_HEADERS[column]) for column in columns]
    return statistics.unpivot(id_cols, value_cols, "measurement", "value")


def select_wave_rows(
    exports: DataFrame,
    municipalities: Sequence[str] = CHART_MUNICIPALITIES,
    since: date = SECOND_WAVE_START,
) -> DataFrame:
    """Return parsed statistics for the given municipalities from the start of a wave onward."""
    return parse_exported_statistics(
        only_since(only_municipalities(exports, municipalities), since)
    )


def all_measure_bands(statistics: DataFrame) -> DataFrame:
    """Unpivot each measure's count, mean and band, and classify the count against the band."""
    value = F.col("value")
    placement = (
        F.when(value < F.col("band_low"), "below")
        .when(value > F.col("band_high"), "above")
        .otherwise("inside")
    )
    unpivoted = statistics.select(
        "municipality",
        "report_date",
        F.inline(F.array(*map(_measure_struct, MEASURES))),
    )
    with_bands = with_deviation_band(unpivoted, "value").drop("value_stddev")
    return with_bands.withColumn("placement", placement)


def _measure_struct(measure: str) -> Column:
    fields = [
        F.col(f"{measure}{suffix}").alias(f"value{suffix}")
        for suffix in ("", "_avg", "_stddev")
    ]
    return F.struct(F.lit(measure).alias("measure"), *fields)
