"""Conversion of JSON members to their declared types, with a strict notion of fit.

Variant casts are lenient (``1.9`` casts to the long 1, ``"12"`` to 12, ``2`` to
true), so the JSON type is checked before every conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import epoch_micros_floor, iso_timestamp, strict_iso_date
from .json import Member

INF = float("inf")


def candidate(member: Member, declared: str, *, true_is_one: bool = False) -> Column:
    """The member converted to its declared type, or NULL when the value does not fit.

    A present member fits when it is JSON null or when this gives a value:

    - STRING: a JSON string.
    - INTEGER: an integer literal within signed 64 bits (``true`` too, as 1, when
      ``true_is_one``).
    - FLOAT: any number, as the nearest double; beyond the double range it does not fit.
    - BOOLEAN: ``true`` or ``false``.
    - TIMESTAMP: epoch seconds in years 1 to 9999, floored to the microsecond, or an
      ISO-8601 timestamp string (UTC when it has no offset).
    - DATE: a string of exactly ``YYYY-MM-DD`` naming a real day.
    """
    m = member
    if declared == "STRING":
        return F.when(m.is_string, m.as_string())
    if declared == "INTEGER":
        # Variant types an integer literal as BIGINT exactly when it fits in 64 bits.
        out = F.when(m.kind == "BIGINT", m.as_long())
        if true_is_one:
            out = out.when(m.is_boolean & m.as_boolean(), F.lit(1).cast("bigint"))
        return out
    if declared == "FLOAT":
        d = m.as_double()
        return F.when(m.is_number, F.when(F.abs(d) != F.lit(INF), d))
    if declared == "BOOLEAN":
        return F.when(m.is_boolean, m.as_boolean())
    if declared == "TIMESTAMP":
        micros = epoch_micros_floor(m.as_decimal())
        return F.when(m.is_number, F.timestamp_micros(micros)).when(m.is_string, iso_timestamp(m.as_string()))
    if declared == "DATE":
        return F.when(m.is_string, strict_iso_date(m.as_string()))
    raise ValueError(f"unknown declared type {declared!r}")


def typed(member: Member, declared: str, *, true_is_one: bool = False) -> tuple[Column, Column]:
    """``(value, fits)`` of a present member under a declared type (see ``candidate``)."""
    value = candidate(member, declared, true_is_one=true_is_one)
    return value, member.is_null | value.isNotNull()
