"""Projection of the declared members and their conversion to declared types."""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..schema import Schema
from .members import Evaluation
from .parse import TEXT, with_document

_WS = re.compile(r"[ \t\n\r]*")
_STRING = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"', re.S)
_NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?")


def _value_end(s: str, i: int) -> int:
    """End index of the JSON value starting at ``s[i]`` (the text is known to be valid)."""
    c = s[i]
    if c == '"':
        return _STRING.match(s, i).end()
    if c in "{[":
        depth = 0
        while True:
            c = s[i]
            if c == '"':
                i = _STRING.match(s, i).end()
                continue
            if c in "{[":
                depth += 1
            elif c in "}]":
                depth -= 1
                if depth == 0:
                    return i + 1
            i += 1
    m = _NUMBER.match(s, i)
    if m is not None and m.end() > i:
        return m.end()
    for word in ("true", "false", "null"):
        if s.startswith(word, i):
            return i + len(word)
    raise ValueError(f"no JSON value at offset {i}")


def member_literals(text: str) -> dict[str, str]:
    """Top-level members of a JSON object text, each as its value written in the text.

    The last occurrence of a repeated name wins.  The text must already be known to be
    one valid JSON object.
    """
    i = _WS.match(text, 0).end() + 1
    out: dict[str, str] = {}
    i = _WS.match(text, i).end()
    if text[i] == "}":
        return out
    while True:
        m = _STRING.match(text, i)
        key = json.loads(m.group())
        i = _WS.match(text, m.end()).end() + 1
        i = _WS.match(text, i).end()
        j = _value_end(text, i)
        out[key] = text[i:j]
        i = _WS.match(text, j).end()
        if text[i] != ",":
            return out
        i = _WS.match(text, i + 1).end()


def _ship_by_value() -> None:
    """Send this module's helpers with the UDF, so executors need not install the package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _literals_udf(names: list[str]):
    _ship_by_value()

    @pandas_udf("array<string>")
    def literals(texts: pd.Series) -> pd.Series:
        def one(t):
            if t is None:
                return None
            found = member_literals(t)
            return [found.get(n) for n in names]

        return texts.map(one)

    return literals


def project_fields(df: DataFrame, schema: Schema, **source) -> DataFrame:
    """Object messages with one string column per declared field and ``missing``.

    Each column holds the member's JSON value exactly as written in the payload
    (strings keep quotes and escapes, JSON null gives ``null``), or NULL when absent.
    ``missing`` lists absent declared names in declared order.  Reading the literal
    text needs a small tokenizer, which runs as an Arrow-batched pandas UDF; the
    ingestion itself never needs it.
    """
    ev = Evaluation(schema)
    df = ev.prepare(with_document(df, **source))
    objects = df.where(ev.is_object)
    lit = _literals_udf(schema.names)(F.col(TEXT))
    out = objects.withColumn("__eg_literals", lit)
    for i, name in enumerate(schema.names):
        out = out.withColumn(name, F.col("__eg_literals")[i])
    return out.withColumn("missing", ev.missing()).drop("__eg_literals")


def cast_to_schema(df: DataFrame, schema: Schema, **source) -> DataFrame:
    """Complete object messages with each declared field typed and ``mismatch``.

    ``mismatch`` lists, in declared order, the fields whose non-null JSON value does
    not fit the declared type; those fields are NULL.
    """
    ev = Evaluation(schema)
    df = ev.prepare(with_document(df, **source))
    complete = df.where(ev.is_object & ~ev.any_missing())
    return complete.select("*", *ev.typed_columns(), ev.mismatch().alias("mismatch"))
