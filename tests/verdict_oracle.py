"""A plain-Python statement of the verdict rules, one message at a time.

It is slow and local on purpose: tests compare the Spark plans against it on
whole tables.  Numbers keep their spelling (integer literal or not), duplicate
keys keep the last value, and only RFC 8259 JSON is accepted.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation
from zoneinfo import ZoneInfo

EPOCH_MIN, EPOCH_END = -62135596800, 253402300800
ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}\Z")
ISO_TS = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\Z"
)


class Num:
    def __init__(self, text: str, integer: bool):
        self.text, self.integer = text, integer

    def decimal(self):
        try:
            return Decimal(self.text)
        except InvalidOperation:
            return None


def _reject_constant(name):
    raise ValueError(name)


def decode(value: bytes):
    try:
        return value.decode("utf-8")
    except UnicodeDecodeError:
        return None


MISSING = object()


def parse(text: str):
    """(ok, value): ok is False unless text is exactly one JSON value."""
    try:
        v = json.loads(
            text,
            parse_int=lambda s: Num(s, True),
            parse_float=lambda s: Num(s, False),
            parse_constant=_reject_constant,
            object_pairs_hook=dict,
        )
    except (ValueError, RecursionError):
        return False, None
    return True, v


def strict_date(v):
    if not isinstance(v, str) or not ISO_DATE.match(v) or v.startswith("0000"):
        return None
    try:
        return dt.date(int(v[:4]), int(v[5:7]), int(v[8:10]))
    except ValueError:
        return None


def epoch_seconds(v):
    if not isinstance(v, Num):
        return None
    d = v.decimal()
    if d is None or not d.is_finite() or not (EPOCH_MIN <= d < EPOCH_END):
        return None
    return d


def day_of(d: Decimal, tz: str):
    secs = int(d.to_integral_value(rounding="ROUND_FLOOR"))
    if tz == "UTC":
        return dt.date(1970, 1, 1) + dt.timedelta(days=secs // 86400)
    return (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=secs)).astimezone(ZoneInfo(tz)).date()


def iso_timestamp(v: str):
    m = ISO_TS.match(v)
    if not m or v.startswith("0000"):
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = (m.group(7) or ".")[1:]
    us = int((frac + "000000")[:6])
    off = m.group(8)
    try:
        t = dt.datetime(y, mo, d, h, mi, s, us)
    except ValueError:
        return None
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        oh, om = int(off[1:3]), int(off[4:6])
        if oh > 18 or om > 59:
            return None
        t = t - sign * dt.timedelta(hours=oh, minutes=om)
    return (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def typed(v, declared: str, true_is_one: bool = False):
    """(fits, value) of a present member; value as Python (timestamps as epoch micros)."""
    if v is None:
        return True, None
    if declared == "STRING":
        return (True, v) if isinstance(v, str) else (False, None)
    if declared == "INTEGER":
        if isinstance(v, bool):
            return (True, 1) if (true_is_one and v) else (False, None)
        if isinstance(v, Num) and v.integer and -(2 ** 63) <= int(v.text) < 2 ** 63:
            return True, int(v.text)
        return False, None
    if declared == "FLOAT":
        if isinstance(v, Num):
            f = float(v.text)
            if f not in (float("inf"), float("-inf")):
                return True, f
        return False, None
    if declared == "BOOLEAN":
        return (True, v) if isinstance(v, bool) else (False, None)
    if declared == "TIMESTAMP":
        if isinstance(v, Num):
            d = epoch_seconds(v)
            if d is None:
                return False, None
            return True, int((d * 1000000).to_integral_value(rounding="ROUND_FLOOR"))
        if isinstance(v, str):
            us = iso_timestamp(v)
            return (us is not None), us
        return False, None
    if declared == "DATE":
        d = strict_date(v)
        return (d is not None), d
    raise ValueError(declared)


def verdict(payload, fields: list[tuple[str, str]], tz: str = "UTC", *, is_text: bool = False):
    """(reason, typed values by name) for one message under a schema."""
    text = payload if is_text else decode(payload)
    if text is None:
        return "invalid_utf8", None
    ok, doc = parse(text)
    if not ok:
        return "malformed_json", None
    if not isinstance(doc, dict):
        return "not_an_object", None
    names = [n for n, _ in fields]
    if any(n not in doc for n in names):
        return "missing_field", None
    ts, name, ver = doc["event_timestamp"], doc["event_name"], doc["event_version"]
    if not (isinstance(ts, Num) and not ts.integer):
        return "timestamp_not_float", None
    if not isinstance(name, str):
        return "name_not_string", None
    ver_ok = (ver is True) or (isinstance(ver, Num) and ver.integer and int(ver.text) >= 1)
    if not ver_ok:
        return "bad_version", None
    pdate = strict_date(doc["date"])
    if pdate is None:
        return "bad_date", None
    secs = epoch_seconds(ts)
    if secs is None:
        return "timestamp_out_of_range", None
    if pdate != day_of(secs, tz):
        return "date_mismatch", None
    values = {}
    for n, t in fields:
        fits, val = typed(doc[n], t, true_is_one=(n == "event_version"))
        if not fits:
            return "type_mismatch", None
        values[n] = val
    return None, values
