"""Ingestion of one schema: decode, parse, project, check and type every message.

``ingest`` returns the accepted rows and the rejected messages as two DataFrames
over the same input, for batch and streaming input alike.  It is a narrow plan:
one scan, one parse per message, no shuffle and no Python evaluation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.rules import RAISING, quality_gate
from ..schema import Schema

REJECT_COLUMNS = ("schema_key", "reason", "detail")


@dataclass
class Ingested:
    """Both outputs of one ingestion.  ``gated`` holds every row with its verdict."""

    schema: Schema
    gated: DataFrame
    accepted: DataFrame
    rejected: DataFrame


#: Begins the error of a strict run, before the schema key and the reason.
STOPPED = "message stops the strict ingestion"


def _strict_filter(reason, key: str):
    message = F.concat(F.lit(f"{STOPPED} of {key}: "), reason)
    return F.when(reason.isin(*RAISING), F.raise_error(message)).otherwise(reason.isNull())


def ingest(
    messages: DataFrame,
    schema: Schema,
    *,
    tz: str = "UTC",
    on_error: str = "quarantine",
    keep: tuple[str, ...] = ("message_id",),
    reject_keep: tuple[str, ...] | None = None,
    value: str = "value",
    text: str | None = None,
) -> Ingested:
    """Apply the quality gate of ``schema`` to every message.

    ``accepted`` has the ``keep`` columns, then the declared fields with their declared
    types.  ``rejected`` has the ``reject_keep`` columns (default ``keep`` plus
    ``received_at`` when present), ``schema_key``, ``reason``, ``detail`` and the original
    payload, byte for byte, so it can be replayed.

    ``on_error="fail"`` makes evaluating ``accepted`` raise on the first message whose
    reason is one that stops a strict run (see ``RAISING``); discarded messages are
    dropped silently.  The default, ``"quarantine"``, never raises.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    schema.require_valid()
    source = {"text": text} if text is not None else {"value": value}
    gated = quality_gate(messages, schema, tz, **source)
    reason = F.col("reason")
    fields = [F.col("__eg_row")[f.name].alias(f.name) for f in schema.fields]
    keep_cols = [F.col(c) for c in keep]
    if on_error == "fail":
        accepted = gated.where(_strict_filter(reason, schema.key)).select(*keep_cols, *fields)
    else:
        accepted = gated.where(reason.isNull()).select(*keep_cols, *fields)
    if reject_keep is None:
        reject_keep = tuple(keep) + tuple(c for c in ("received_at",) if c in messages.columns and c not in keep)
    payload = text if text is not None else value
    rejected = gated.where(reason.isNotNull()).select(
        *[F.col(c) for c in reject_keep],
        F.lit(schema.key).alias("schema_key"),
        reason.alias("reason"),
        F.col("detail"),
        F.col(payload),
    )
    return Ingested(schema, gated, accepted, rejected)
