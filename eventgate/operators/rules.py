"""The ordered quality rules and the gate that applies them.

A message has one verdict: the first rule it fails, or NULL when it is accepted.

===== ======================== ===========================================================
order reason                   fails when
===== ======================== ===========================================================
1     invalid_utf8             the payload is not well-formed UTF-8
2     malformed_json           the text is not exactly one JSON value
3     not_an_object            the value is not an object
4     missing_field            a declared member is absent (JSON null is present)
5     timestamp_not_float      event_timestamp is not a number with fraction or exponent
6     name_not_string          event_name is not a string
7     bad_version              event_version is not an integer literal >= 1 (or ``true``)
8     bad_date                 date is not a ``YYYY-MM-DD`` string naming a real day
9     timestamp_out_of_range   event_timestamp is outside years 1 to 9999
10    date_mismatch            date differs from the day of event_timestamp in ``tz``
11    type_mismatch            a non-null value does not fit its declared type
===== ======================== ===========================================================

Rules 1-4, 8 and 9 are the conditions that stop a strict run (``on_error="fail"``);
the others drop the message silently there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import Schema
from .members import Evaluation
from .parse import fence, with_document

REASONS = (
    "invalid_utf8", "malformed_json", "not_an_object", "missing_field", "timestamp_not_float",
    "name_not_string", "bad_version", "bad_date", "timestamp_out_of_range", "date_mismatch",
    "type_mismatch",
)
RAISING = ("invalid_utf8", "malformed_json", "not_an_object", "missing_field", "bad_date", "timestamp_out_of_range")
DISCARDING = tuple(r for r in REASONS if r not in RAISING)


def _complete(df: DataFrame, ev: Evaluation) -> DataFrame:
    """Object messages with every declared member present."""
    return df.where(ev.is_object & ~ev.any_missing())


def check_event_timestamp(df: DataFrame, schema: Schema, **source) -> DataFrame:
    """Keep complete messages whose event_timestamp is a number with fraction or exponent."""
    ev = Evaluation(schema)
    df = ev.prepare(with_document(df, **source))
    return _complete(df, ev).where(F.coalesce(ev.timestamp_is_float(), F.lit(False)))


def check_event_name(df: DataFrame, schema: Schema, **source) -> DataFrame:
    """Keep complete messages whose event_name is a JSON string (any content)."""
    ev = Evaluation(schema)
    df = ev.prepare(with_document(df, **source))
    return _complete(df, ev).where(F.coalesce(ev.name_is_string(), F.lit(False)))


def check_event_version(df: DataFrame, schema: Schema, **source) -> DataFrame:
    """Keep complete messages whose event_version is an integer literal >= 1, or true."""
    ev = Evaluation(schema)
    df = ev.prepare(with_document(df, **source))
    return _complete(df, ev).where(F.coalesce(ev.version_ok(), F.lit(False)))


def check_partition_date(df: DataFrame, schema: Schema, tz: str = "UTC", **source) -> DataFrame:
    """Keep complete messages with a float event_timestamp whose day in ``tz`` equals date."""
    ev = Evaluation(schema, tz)
    df = ev.prepare(with_document(df, **source))
    pdate, edate = ev.partition_date(), ev.event_date()
    ok = F.coalesce(ev.timestamp_is_float(), F.lit(False)) & pdate.isNotNull() & edate.isNotNull() & (pdate == edate)
    return _complete(df, ev).where(ok)


def parse_partition_date(df: DataFrame, schema: Schema, **source) -> DataFrame:
    """Object messages that have a date member, with ``partition_date`` read strictly."""
    ev = Evaluation(schema)
    df = ev.prepare(with_document(df, **source))
    return df.where(ev.is_object & ev["date"].present).withColumn("partition_date", ev.partition_date())


def derive_event_date(df: DataFrame, schema: Schema, tz: str = "UTC", **source) -> DataFrame:
    """Object messages with an event_timestamp member, with ``event_date``: its day in ``tz``."""
    ev = Evaluation(schema, tz)
    df = ev.prepare(with_document(df, **source))
    return df.where(ev.is_object & ev["event_timestamp"].present).withColumn("event_date", ev.event_date())


def quality_gate(df: DataFrame, schema: Schema, tz: str = "UTC", *, typed: bool = True, **source) -> DataFrame:
    """Add ``reason`` and ``detail`` to every message, and the typed declared fields.

    The typed fields are added under ``__eg_row`` (a struct in declared order) so they
    never clash with carried columns; ``reason`` and ``detail`` columns already present
    (rejects being replayed) are replaced.  One verdict per input row; nothing is dropped.
    """
    df = df.drop("reason", "detail", "__eg_row")
    ev = Evaluation(schema, tz)
    df = ev.prepare(with_document(df, **source))
    out = fence(df, reason=ev.reason())
    out = out.withColumn("detail", ev.detail(F.col("reason")))
    if typed:
        out = out.withColumn("__eg_row", F.struct(*ev.typed_columns()))
    return out
