"""Decoding and parsing of raw payloads, done once per message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json import decode_utf8, document_of, is_object_text, wrap_for_parse

# Internal columns carried between operators.  The names are reserved.
TEXT = "__eg_text"
DOC = "__eg_doc"
WRAPPED = "__eg_wrapped"

OUTCOMES = ("invalid_utf8", "malformed_json", "not_an_object", "object")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def fence(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` so that each is evaluated exactly once per row.

    Filters on derived columns would otherwise be pushed below the projection that
    computes them, with the parse expression copied into every use.  A generator's
    output cannot be substituted, so the new columns come out of
    ``inline(array(struct(...)))``.  Only the new columns pass through the generator:
    the input columns stay prunable, so the scan still reads only what is used.  It is
    narrow (no shuffle) and works on streaming DataFrames.
    """
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def with_document(df: DataFrame, *, value: str = "value", text: str | None = None) -> DataFrame:
    """Add the decoded text and the parsed JSON document, each computed once per row.

    ``value`` names a binary payload column; pass ``text`` instead for input that is
    already text (lines of exported files).  The document is NULL unless the text is
    exactly one JSON value, optionally surrounded by JSON white space.
    """
    if DOC in df.columns:
        return df
    t = F.col(_quoted(text)) if text is not None else decode_utf8(F.col(_quoted(value)))
    staged = fence(df, **{TEXT: t})
    staged = fence(staged, **{WRAPPED: wrap_for_parse(F.col(TEXT))})
    return fence(staged, **{DOC: document_of(F.col(WRAPPED), F.col(TEXT))}).drop(WRAPPED)


def outcome_column() -> "F.Column":
    text, doc = F.col(TEXT), F.col(DOC)
    return (
        F.when(text.isNull(), F.lit("invalid_utf8"))
        .when(doc.isNull(), F.lit("malformed_json"))
        .when(~is_object_text(text), F.lit("not_an_object"))
        .otherwise(F.lit("object"))
    )


def object_keys_column() -> "F.Column":
    """Distinct top-level member names of an object document, sorted by code point."""
    keys = F.map_keys(F.try_variant_get(F.col(DOC), "$", "map<string,variant>"))
    return F.sort_array(keys)


def decode_messages(messages: DataFrame, *, value: str = "value") -> DataFrame:
    """Add ``text``: the payload decoded as UTF-8, NULL when the bytes are not well-formed."""
    return messages.withColumn("text", decode_utf8(F.col(_quoted(value))))


def parse_messages(messages: DataFrame, *, value: str = "value", text: str | None = None) -> DataFrame:
    """Add ``outcome`` and ``keys``.

    ``outcome`` is invalid_utf8, malformed_json, not_an_object or object; ``keys`` lists
    an object's distinct member names sorted by code point, NULL for other outcomes.
    """
    df = with_document(messages, value=value, text=text)
    outcome = outcome_column()
    return df.withColumn("outcome", outcome).withColumn(
        "keys", F.when(F.col("outcome") == "object", object_keys_column())
    )
