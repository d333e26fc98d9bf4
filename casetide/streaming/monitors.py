"""Streaming jobs that record late-arriving reports and raise incidence alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casetide.definitions import ALERT_THRESHOLD, CODE_COLUMN, WINDOW_DAYS
from casetide.functions.measures import meets_incidence_threshold
from casetide.jobs.stores import DailyTotals
from casetide.operators.daily import aggregate_daily_cases
from casetide.operators.incidence import filter_populated
from casetide.operators.timeliness import missed_windows, received_date
from casetide.operators.windows import trailing_days_window
from casetide.sources.stored import KeyedTable, StoredTable
from casetide.streaming.runner import start_foreach_batch

LATE_REPORT_SCHEMA = (
    "municipality string, report_date date, report_type string, number int, "
    "received_at timestamp_ntz, front_date date, missed_windows int"
)
ALERT_SCHEMA = (
    "municipality_code bigint, window_date date, batch_month date, cases bigint"
)
ALERT_KEY = [CODE_COLUMN, "window_date"]


def start_late_reports(
    reports: DataFrame, output: str, progress: str, available_now: bool = False
) -> StreamingQuery:
    """Record reports dated before the watermark (``front_date``), the max date of earlier batches.

    The streaming rolling report omits each of these reports from ``missed_windows`` windows.
    """
    late_reports = _late_reports_table(reports.sparkSession, output)
    watermarks = StoredTable(
        reports.sparkSession, f"{output}/fronts", "front_date date"
    )

    def record_late_reports(change: str, batch: DataFrame) -> None:
        watermark_row = watermarks.read_last_change().first()
        watermark = F.lit(watermark_row.front_date if watermark_row else None).cast(
            "date"
        )
        late_df = batch.filter(F.col("report_date") < watermark).withColumns(
            {"front_date": watermark, "missed_windows": missed_windows(watermark)}
        )
        # Commit the watermark last, so a replayed batch is never compared with its own dates.
        late_reports.commit(change, late_df)
        watermarks.commit(
            change,
            batch.agg(F.greatest(F.max("report_date"), watermark)).toDF("front_date"),
        )

    return start_foreach_batch(
        reports, record_late_reports, output, progress, available_now
    )


def read_late_reports(spark: SparkSession, output: str) -> DataFrame:
    """Return the late reports recorded so far."""
    return _late_reports_table(spark, output).read()


def _late_reports_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/reports", LATE_REPORT_SCHEMA)


def start_incidence_alerts(
    reports: DataFrame,
    output: str,
    progress: str,
    register: DataFrame,
    available_now: bool = False,
    level: int = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Alert when a municipality's incidence in the week up to a report date first hits ``level``.

    Each alert stores the case count known at that time and the month its batch was received.
    Later reports neither duplicate nor retract it.
    """
    spark = reports.sparkSession
    alerts = _alerts_table(spark, output)
    daily_totals = DailyTotals(
        spark, f"{output}/days", ["cases"], CODE_COLUMN, "bigint"
    )
    week_window = trailing_days_window(CODE_COLUMN, WINDOW_DAYS)

    def raise_alerts(change: str, batch: DataFrame) -> None:
        daily_totals.add(change, aggregate_daily_cases(batch, CODE_COLUMN))
        batch_month = batch.agg(F.trunc(F.max(received_date()), "month")).scalar()
        daily_df, dates = daily_totals.around(change)
        new_alerts = (
            daily_df.withColumns(
                {name: F.sum(name).over(week_window) for name in ("cases", "touched")}
            )
            .filter(F.col("touched") > 0)
            .join(filter_populated(register), CODE_COLUMN)
            .filter(meets_incidence_threshold("cases", level))
            .withColumnRenamed("report_date", "window_date")
            .join(alerts.read(dates), ALERT_KEY, "left_anti")
        )
        alerts.commit(change, new_alerts.withColumn("batch_month", batch_month))

    return start_foreach_batch(reports, raise_alerts, output, progress, available_now)


def read_incidence_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return the alerts raised so far."""
    return _alerts_table(spark, output).read()


def _alerts_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/alerts", ALERT_SCHEMA, ALERT_KEY, "window_date")
