"""Helpers for UTC timestamps and packed minutes (yyyyMMddHHmm), independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_PACKED_MINUTE_FORMAT = "%Y%m%d%H%M"
_MICROS_PER_MINUTE = 60_000_000


def current_packed_minute() -> int:
    return int(datetime.now(UTC).strftime(_PACKED_MINUTE_FORMAT))


def shift_packed_minute(packed: int, delta: timedelta) -> int:
    """Add ``delta`` to a packed minute. Packed minutes sort chronologically, but integer arithmetic on them is invalid."""
    if len(str(packed)) != len("yyyyMMddHHmm"):
        raise ValueError(f"{packed} is not a minute written as yyyyMMddHHmm")
    return int(
        (datetime.strptime(str(packed), _PACKED_MINUTE_FORMAT) + delta).strftime(
            _PACKED_MINUTE_FORMAT
        )
    )


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01").cast("timestamp_ntz")
    )


def utc_date(instant: Column | str) -> Column:
    return to_utc_ntz(instant).cast("date")


def format_utc_timestamp(instant: Column | str) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC, truncating fractional seconds."""
    return F.substring_index(to_utc_ntz(instant).cast("string"), ".", 1)


def utc_stamp(instant: Column | str) -> Column:
    """Format a timestamp as 'yyyyMMdd-HHmmss' in UTC."""
    return F.translate(format_utc_timestamp(instant), " -:", "-")


def pack_minute(instant: Column | str) -> Column:
    """Encode a timestamp's UTC minute as a yyyyMMddHHmm integer."""
    utc_timestamp = to_utc_ntz(instant)
    packed = F.year(utc_timestamp).cast("bigint")
    for extract_field in (F.month, F.dayofmonth, F.hour, F.minute):
        packed = packed * 100 + extract_field(utc_timestamp)
    return packed


def packed_minute_to_timestamp(packed: int) -> Column:
    """Return the start of a packed minute as a constant timestamp, or null if the value is invalid."""
    return F.try_to_timestamp(F.lit(f"{packed}Z"), F.lit("yyyyMMddHHmmX"))


def unpack_date(packed: Column) -> list[Column]:
    """Extract ``year``, ``month`` and ``day`` columns from a packed minute."""
    date = (packed / 10_000).cast("bigint")
    return [
        (date / 10_000).cast("int").alias("year"),
        (date % 10_000 / 100).cast("int").alias("month"),
        (date % 100).cast("int").alias("day"),
    ]


def epoch_minute(instant: Column | str) -> Column:
    """Return whole minutes since the Unix epoch, used to bucket long timelines."""
    return F.floor(F.unix_micros(instant) / _MICROS_PER_MINUTE)
