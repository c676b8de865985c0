"""Continuous ingestion with Structured Streaming.

Landed message files are read as a stream with a declared schema and run through
the same ``ingest`` plan as batch input.  Accepted rows and rejects are two
queries with their own checkpoints into file sinks, whose commit logs make every
restart exactly-once: no row is lost or repeated, however often a query stops.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.rules import REASONS
from ..plans.ingest import ingest
from ..schema import Schema
from ..sources.messages import read_messages


@dataclass
class StreamPaths:
    """Where one key's streaming outputs and checkpoints live under ``root``."""

    root: str
    key: str

    @property
    def accepted(self) -> str:
        return f"{self.root}/{self.key}"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects/{self.key}"

    def checkpoint(self, output: str) -> str:
        return f"{self.root}/_checkpoints/{self.key}/{output}"


def _trigger(writer, trigger: str | None):
    if trigger in (None, "availableNow"):
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def start_ingest_stream(
    spark: SparkSession,
    source: str | None,
    schema: Schema,
    root: str,
    *,
    subscription: str | None = None,
    tz: str = "UTC",
    trigger: str | None = "availableNow",
    max_files_per_trigger: int | None = None,
    source_options: dict | None = None,
    messages: DataFrame | None = None,
    table: str | None = None,
    on_error: str = "quarantine",
) -> tuple[StreamingQuery, ...]:
    """Start the accepted-rows and rejects queries of one key.

    ``trigger`` is ``"availableNow"`` (process what has landed, then stop), ``"once"``
    or a processing-time interval such as ``"1 minute"``.

    ``messages`` may be any stream with a binary column ``value``; a ``message_id`` is kept
    where there is one.  ``table`` names a catalog table for the accepted rows, whose files
    still lie under ``root``.  With ``on_error="fail"`` there is only the accepted-rows query.
    It ends with an error at the first message that stops a strict run, without committing
    that micro-batch, and does so again whenever it is restarted.
    """
    paths = StreamPaths(root, schema.key)
    if messages is None:
        messages = read_messages(
            spark, source, subscription or schema.default_subscription, streaming=True,
            max_files_per_trigger=max_files_per_trigger, **(source_options or {}),
        )
    ing = ingest(messages, schema, tz=tz, on_error=on_error, keep=tuple(c for c in ("message_id",) if c in messages.columns))
    name = schema.job_name
    acc = (
        ing.accepted.writeStream.format("parquet").outputMode("append").partitionBy("date")
        .option("checkpointLocation", paths.checkpoint("accepted")).queryName(f"{name}-accepted")
    )
    acc = _trigger(acc, trigger)
    accepted = acc.option("path", paths.accepted).toTable(table) if table else acc.start(paths.accepted)
    if on_error == "fail":
        return (accepted,)
    # Live counts per reason, reported with every micro-batch's progress
    # (``query.lastProgress["observedMetrics"]["rejects"]``).
    rejected = ing.rejected.observe("rejects", *[F.count(F.when(F.col("reason") == r, True)).alias(r) for r in REASONS])
    rej = (
        rejected.writeStream.format("parquet").outputMode("append").partitionBy("reason")
        .option("checkpointLocation", paths.checkpoint("rejects")).queryName(f"{name}-rejects")
    )
    return accepted, _trigger(rej, trigger).start(paths.rejects)


def failures(queries: list[StreamingQuery]) -> dict[int, Exception]:
    """Wait until every query has stopped; the errors of those that failed, by position."""
    errors = {}
    for n, query in enumerate(queries):
        try:
            query.awaitTermination()
        except Exception as error:
            errors[n] = error
    return errors


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has stopped; re-raise the first failure after all ended."""
    for error in failures(queries).values():
        raise error
