"""Jobs exposing each operator over the message table, for one schema's subscription.

Each function takes a session and a folder of tables and returns a DataFrame.
Operators that depend on a schema use ``sale_complete_v1`` and read its default
subscription, ``sale_complete_subscription``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import (
    cast_to_schema as _cast, check_event_name as _name, check_event_timestamp as _ts,
    check_event_version as _ver, check_partition_date as _pdate_check, decode_messages as _decode,
    derive_event_date as _edate, parse_messages as _parse, parse_partition_date as _pdate,
    project_fields as _project, quality_gate as _gate,
)
from ..operators.rules import REASONS
from ..sinks.tables import append_rejects, append_table, read_rejects, read_table
from ..sources.messages import read_messages
from .common import Tables

KEY = "sale_complete_v1"
log = logging.getLogger(__name__)


def _own(t: Tables, key: str = KEY):
    s = t.schema(key)
    return s, t.messages(s.default_subscription)


def read_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages of sale_complete_subscription, payload bytes untouched."""
    t = Tables(spark, folder)
    return read_messages(spark, t.path("messages"), "sale_complete_subscription").select(
        "message_id", "publish_time", "received_at", "value"
    )


def decode_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _decode(t.messages()).select("message_id", "subscription", "received_at", "text")


def parse_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _parse(t.messages()).select("message_id", "subscription", "received_at", "outcome", "keys")


def project_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    s, m = _own(t)
    return _project(m, s).select("message_id", "received_at", *s.names, "missing")


def cast_to_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    s, m = _own(t)
    return _cast(m, s).select("message_id", "received_at", *s.names, "mismatch")


def parse_partition_date_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    s, m = _own(t)
    return _pdate(m, s).select("message_id", "received_at", "partition_date")


def derive_event_date_job(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    t = Tables(spark, folder)
    s, m = _own(t)
    return _edate(m, s, tz).select("message_id", "received_at", "event_date")


def check_event_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    s, m = _own(t)
    return _ts(m, s).select("message_id", "received_at")


def check_event_name_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    s, m = _own(t)
    return _name(m, s).select("message_id", "received_at")


def check_event_version_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    s, m = _own(t)
    return _ver(m, s).select("message_id", "received_at")


def check_partition_date_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    s, m = _own(t)
    return _pdate_check(m, s).select("message_id", "received_at")


def quality_gate_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    s, m = _own(t)
    return _gate(m, s, typed=False).select("message_id", "received_at", "reason")


def reason_counts_observation(name: str) -> tuple[Observation, list]:
    """An observation counting rows per reason, readable while and after a write runs."""
    obs = Observation(name)
    metrics = [F.count(F.when(F.col("reason") == r, True)).alias(r) for r in REASONS]
    return obs, metrics


def discard_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append the rejects of sale_complete_v1 to a shared rejects table and read them back.

    Per-reason counts are observed during the write and logged at its end.  Query listeners
    get them too, as they do a streaming query's live metrics.
    """
    t = Tables(spark, folder)
    ing = t.ingest(KEY)
    run = t.run_folder("discard-log")
    obs, metrics = reason_counts_observation("rejects_sale_complete_v1")
    append_rejects(ing.rejected.observe(obs, *metrics), f"{run}/rejects", KEY)
    log.info("%s: rejected messages by reason: %s", KEY, obs.get)
    return read_rejects(spark, f"{run}/rejects").where(F.col("schema_key") == KEY)


def append_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append the accepted sale_complete_v1 rows to a new date-partitioned table; read it back."""
    t = Tables(spark, folder)
    ing = t.ingest(KEY)
    target = f"{t.run_folder('append-table')}/{KEY}"
    append_table(ing.accepted, target)
    return read_table(spark, target, ing.schema)
