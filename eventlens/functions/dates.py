"""Date and time expressions that are independent of the session and host time zones."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from eventlens.functions.numbers import floor_div
from eventlens.vocabulary import TIMESTAMP_COL

REPORT_ZONE = "Asia/Taipei"

# Durations in microseconds, the unit of event timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Beyond this limit (about 290,000 years from the epoch), adding a time zone offset could overflow.
MAX_SAFE_MICROS = 2**63 - DAY


def _to_local_micros(micros: Column, zone: str) -> Column:
    clamped = (
        when(micros > MAX_SAFE_MICROS, MAX_SAFE_MICROS)
        .when(micros < -MAX_SAFE_MICROS, -MAX_SAFE_MICROS)
        .otherwise(micros)
    )
    return unix_micros(from_utc_timestamp(timestamp_micros(clamped), zone))


def local_date(micros: Column, zone: str = REPORT_ZONE) -> Column:
    """Convert epoch microseconds to the local date in `zone`."""
    return date_from_unix_date(
        floor_div(_to_local_micros(micros, zone), DAY).cast("int")
    )


def local_hour(micros: Column, zone: str = REPORT_ZONE) -> Column:
    """Convert epoch microseconds to the local hour (0-23) in `zone`."""
    return pmod(floor_div(_to_local_micros(micros, zone), HOUR), lit(24)).cast("int")


def event_day(zone: str = REPORT_ZONE) -> Column:
    """Return the event's local date, which may differ from its shard date."""
    return local_date(col(TIMESTAMP_COL), zone)


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(date_col, "week")


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_literal(dt: datetime) -> Column:
    """Build a literal for comparison with UTC `timestamp_ntz` columns. A naive `dt` is read as UTC."""
    return lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def epoch_micros(utc_timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` column to epoch microseconds.

    Avoids `timestamp_diff`, which uses the session time zone and is off by an hour in DST gaps.
    """
    since_epoch = utc_timestamp - utc_literal(datetime(1970, 1, 1))
    return call_function("div", since_epoch, expr("INTERVAL '0.000001' SECOND"))
