"""Timestamp parsing and bucketing, always in UTC."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.domain import DayWindow

MINUTE_MICROS = 60 * 1_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

# Source timestamps use the format yyyy-MM-dd'T'HH:mm:ss. Year 0 is not a valid calendar year.
_SOURCE_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"

# Unambiguous format variants: a space instead of the T, a .000 fraction, or a Z suffix.
_RECOVERABLE_TIMESTAMP_PATTERN = r"\A(.{10})(?: (.{8})|T(.{8})(?:\.000|Z)?)\z"


def parse_eventtime(text: Column) -> Column:
    """Parse ``text`` as a timestamp in the exact source format, returning null if invalid.

    The regex validates the format and the cast validates the date. Together they take about half
    the time of a datetime formatter, which matters because this runs on every input row.
    """
    timestamp_ntz = F.when(
        text.rlike(_SOURCE_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )
    return F.timestamp_seconds(F.unix_timestamp(timestamp_ntz))


def recover_eventtime(text: Column) -> Column:
    """Parse like `parse_eventtime`, but allow one unambiguous deviation from the format."""
    return parse_eventtime(
        F.regexp_replace(text, _RECOVERABLE_TIMESTAMP_PATTERN, "$1T$2$3")
    )


def format_source_timestamp(time: Column | str = "eventtime") -> Column:
    """Convert a timestamp to a string in the source format."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    timestamp_ntz = F.timestamp_add("SECOND", F.unix_seconds(time), epoch)
    return F.translate(timestamp_ntz.cast("string"), " ", "T")


def to_epoch_day(micros: Column) -> Column:
    """Convert epoch microseconds to UTC days since 1970-01-01, rounding down."""
    midnight_micros = micros - F.pmod(micros, F.lit(DAY_MICROS))
    return F.call_function("div", midnight_micros, F.lit(DAY_MICROS)).cast("int")


def event_day(time: Column | str = "eventtime") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(to_epoch_day(F.unix_micros(time))).alias("event_day")


def event_month(time: str = "eventtime") -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(event_day(time), "month").alias("month_start")


def hour_of_day(time: str = "eventtime") -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.floor(F.pmod(F.unix_micros(time), F.lit(DAY_MICROS)) / HOUR_MICROS)


def start_of_day(day: date) -> Column:
    """Return the UTC start of ``day`` as a constant that allows Parquet predicate pushdown."""
    return F.timestamp_micros(F.unix_date(F.lit(day)) * DAY_MICROS)


def window_days_array(window: DayWindow) -> Column:
    """Return the dates in ``window`` as an array column."""
    return F.sequence(F.lit(window.start), F.lit(window.end))
