"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 10000-01-01T00:00:00Z: the range of
# instants that have a calendar day in years 1 to 9999.
EPOCH_MIN = -62135596800
EPOCH_END = 253402300800

SECONDS_PER_DAY = 86400
MICROS_PER_DAY = 86400 * 1000000

# A calendar date written exactly as YYYY-MM-DD with ASCII digits.
ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
# A timestamp string: date, 'T' or space, hh:mm:ss, optional fraction, optional Z or offset.
ISO_TIMESTAMP = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\\z"


def strict_iso_date(s: Column) -> Column:
    """``s`` read as a proleptic Gregorian date in years 0001 to 9999, or NULL.

    Only exactly ten characters ``YYYY-MM-DD`` naming a real day are accepted: no
    white space, other separators, missing padding, compact forms, times or offsets.
    """
    shaped = s.rlike(ISO_DATE) & ~s.startswith("0000")
    return F.when(shaped, F.try_to_date(s, "yyyy-MM-dd"))


def floor_div(x: Column, d: int) -> Column:
    """Integer division rounding towards minus infinity, exact for any bigint.

    The dividend is made an exact multiple first, and the division runs in decimal,
    so no double rounding can move a value across a boundary.
    """
    exact_multiple = (x - F.pmod(x, F.lit(d))).cast("decimal(20,0)")
    return (exact_multiple / F.lit(d).cast("decimal(20,0)")).cast("bigint")


def epoch_seconds_in_range(d: Column) -> Column:
    """True when decimal epoch seconds ``d`` lie in [EPOCH_MIN, EPOCH_END)."""
    return d.isNotNull() & (d >= F.lit(EPOCH_MIN)) & (d < F.lit(EPOCH_END))


def epoch_micros_floor(d: Column) -> Column:
    """Microseconds since the epoch of decimal seconds ``d``, floored; NULL out of range.

    Within range the value has at most 12 integer digits, so decimal(30,18) times
    decimal(7,0) is computed exactly in decimal(38,18).
    """
    exact = d.cast("decimal(30,18)") * F.lit(Decimal(1000000)).cast("decimal(7,0)")
    return F.when(epoch_seconds_in_range(d), F.floor(exact).cast("bigint"))


def epoch_seconds_floor(d: Column) -> Column:
    """Whole epoch seconds of decimal seconds ``d``, floored; NULL out of range."""
    return F.when(epoch_seconds_in_range(d), F.floor(d).cast("bigint"))


def day_of_epoch_seconds(secs: Column, tz: str = "UTC") -> Column:
    """Calendar day in ``tz`` of whole epoch seconds ``secs``.

    UTC days change exactly at multiples of 86400 seconds.  Other zones shift the
    instant by that zone's offset at the instant first.
    """
    if tz in ("UTC", "Z", "Etc/UTC", "+00:00"):
        return F.date_from_unix_date(floor_div(secs, SECONDS_PER_DAY).cast("int"))
    local = F.from_utc_timestamp(F.timestamp_seconds(secs), tz)
    return F.date_from_unix_date(floor_div(F.unix_micros(local), MICROS_PER_DAY).cast("int"))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def iso_timestamp(s: Column) -> Column:
    """Instant of an ISO-8601 timestamp string, or NULL when ``s`` is not one.

    A fraction is truncated to microseconds and a string without offset is UTC.
    """
    shaped = s.rlike(ISO_TIMESTAMP) & ~s.startswith("0000")
    trimmed = F.regexp_replace(s, "(\\.[0-9]{6})[0-9]+", "$1")
    zoned = F.when(trimmed.rlike("(Z|[+-][0-9]{2}:[0-9]{2})\\z"), trimmed).otherwise(F.concat(trimmed, F.lit("Z")))
    return F.when(shaped, zoned.try_cast("timestamp"))
