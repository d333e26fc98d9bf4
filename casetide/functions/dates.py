"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetide.definitions import UTC_OFFSET_HOURS, WINDOW_DAYS

SECONDS_PER_DAY = 86_400
OFFSET_SECONDS = UTC_OFFSET_HOURS * 3_600
LOCAL_MIDNIGHT_IN_UTC = f"T{24 - UTC_OFFSET_HOURS:02d}:00:00.000Z"


def utc_midnight_seconds(date_col: Column | str) -> Column:
    """Return the epoch seconds at 00:00 UTC on a date."""
    return F.unix_date(date_col).cast("bigint") * SECONDS_PER_DAY


def event_seconds(date_col: Column | str) -> Column:
    """Return the epoch seconds at local midnight at the start of a report date."""
    return utc_midnight_seconds(date_col) - OFFSET_SECONDS


def event_time(date_col: Column | str) -> Column:
    """Return the timestamp at which a report date starts."""
    return F.timestamp_seconds(event_seconds(date_col))


def date_at_offset(timestamp_col: Column | str, offset_seconds: int = 0) -> Column:
    """Return the calendar date of a timestamp at a fixed UTC offset."""
    epoch_days = F.floor(
        (F.unix_seconds(timestamp_col) + offset_seconds) / SECONDS_PER_DAY
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def format_published_date(date_col: Column | str) -> Column:
    """A report date's start printed in UTC: 2020-07-01 reads ``2020-06-30T22:00:00.000Z``."""
    return F.concat(
        F.date_sub(date_col, 1).cast("string"), F.lit(LOCAL_MIDNIGHT_IN_UTC)
    )


def parse_chart_date(timestamp_str: Column) -> Column:
    """Parse the date prefix of a published timestamp, which is one day before its report date."""
    return F.substring(timestamp_str, 1, 10).cast("date")


def parse_report_date(timestamp_str: Column) -> Column:
    """Parse an ISO timestamp into a report date. The usual format skips the slow timestamp parser."""
    return F.when(
        timestamp_str.endswith(LOCAL_MIDNIGHT_IN_UTC),
        F.date_add(parse_chart_date(timestamp_str), 1),
    ).otherwise(date_at_offset(timestamp_str.cast("timestamp"), OFFSET_SECONDS))


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date_col, "week")


def explode_window_dates(date_col: Column | str, days: int = WINDOW_DAYS) -> Column:
    """Explode a date into the end dates of all sliding windows that contain it."""
    return F.explode(F.array(*[F.date_add(date_col, offset) for offset in range(days)]))


def ntz_to_epoch_seconds(ntz_col: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to whole epoch seconds."""
    seconds_of_day = (
        F.hour(ntz_col) * 3_600 + F.minute(ntz_col) * 60 + F.second(ntz_col)
    )
    return utc_midnight_seconds(ntz_col.cast("date")) + seconds_of_day


def epoch_ms_to_ntz(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a ``timestamp_ntz`` in UTC."""
    return F.expr("timestamp_ntz '1970-01-01'") + epoch_ms * F.expr(
        "interval 1 millisecond"
    )
