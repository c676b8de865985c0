"""Streaming jobs over the message table read as a stream of landed files.

Each run processes everything landed (``availableNow``), is then started again
from its checkpoint to show that a restart adds nothing, and returns its output
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.catalogue import STATUS_SCHEMA, IngestionError
from ..plans.ingest import STOPPED, ingest
from ..plans.reports import daily_sales, revenue
from ..sinks.parts import date_files, merge_parts, read_parts, start_parts
from ..sinks.tables import REJECTS_SCHEMA, read_table, table_schema
from ..streaming.aggregates import ROCKSDB, hourly_sales, start_dedup, start_overwriting
from ..streaming.ingest import StreamPaths, await_all, failures, start_ingest_stream
from ..schema import Schema
from ..session import path_kind
from .common import Tables, union_all

#: Consumers with names of their own: schema key, subscription, and dataset and table.
NAMED_CONSUMERS = (
    ("sale_complete_v1", "sale_complete_audit_subscription", "audit.sales"),
    ("sale_complete_v2", "sale_complete_subscription", "shop.sales_v2"),
    ("registration_v1", "registration_subscription", "crm.registrations"),
    ("page_view_v1", "page_view_subscription", "web.page_views"),
)


def _run_twice(start) -> None:
    """Run to the end of the landed input, then restart from the checkpoint once."""
    for _ in range(2):
        await_all(list(start()))


def _stream_ingest(spark: SparkSession, folder: str, key: str) -> DataFrame:
    t = Tables(spark, folder)
    schema = t.schema(key)
    root = t.run_folder(f"stream-{key}")
    _run_twice(lambda: start_ingest_stream(spark, folder, schema, root, messages=t.message_stream(schema.default_subscription)))
    return read_table(spark, StreamPaths(root, key).accepted, schema)


def stream_ingest_sale_complete_v1(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_ingest(spark, folder, "sale_complete_v1")


def stream_ingest_registration_v1(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_ingest(spark, folder, "registration_v1")


def read_stream_rejects(spark: SparkSession, root: str, key: str) -> DataFrame:
    schema = T.StructType([f for f in REJECTS_SCHEMA.fields if f.name != "reason"] + [T.StructField("reason", T.StringType(), True)])
    return spark.read.schema(schema).parquet(StreamPaths(root, key).rejects).select(*REJECTS_SCHEMA.fieldNames())


def stream_ingest_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """One pair of named streaming queries per ingested key, all running at once.

    If some keys fail, the others still finish; then an ``IngestionError`` has the report on all.
    """
    t = Tables(spark, folder)
    root = t.run_folder("stream-catalogue")
    todo = t.ingested()
    failed: dict[str, Exception] = {}
    for _ in range(2):
        queries = [q for p in todo for q in start_ingest_stream(spark, folder, p.schema, root, messages=t.message_stream(p.subscription))]
        failed = {todo[n // 2].key: error for n, error in failures(queries).items()}
    counts = {}
    for p in todo:
        paths = StreamPaths(root, p.key)
        n_acc = read_table(spark, paths.accepted, p.schema).count() if path_kind(spark, paths.accepted) else 0
        n_rej = read_stream_rejects(spark, root, p.key).count() if path_kind(spark, paths.rejects) else 0
        counts[p.key] = (n_acc, n_rej)
    rows = [(p.key, "failed" if p.key in failed else p.status, sum(counts.get(p.key, (0, 0))), *counts.get(p.key, (0, 0))) for p in t.plans]
    report = spark.createDataFrame(rows, STATUS_SCHEMA)
    if failed:
        raise IngestionError(failed, report)
    return report


def stream_named_consumers(spark: SparkSession, folder: str, consumers=NAMED_CONSUMERS) -> DataFrame:
    """Consumers that get payload bytes alone and write to catalog tables of given names.

    Tables start empty, so every run has datasets of its own: the given names and a suffix.
    Returns the envelopes of all rows in them, with the names as given.
    """
    t = Tables(spark, folder)
    root = t.run_folder("stream-named")
    suffix = root.rpartition("-")[2]
    names = {}
    for _, _, target in consumers:
        dataset, _, table = target.partition(".")
        names[target] = f"`{dataset}_{suffix}`.`{table}`"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{dataset}_{suffix}` LOCATION '{root}/{dataset}'")
    _run_twice(lambda: [q for key, subscription, target in consumers for q in start_ingest_stream(
        spark, None, t.schema(key), f"{root}/{target}", messages=t.message_stream(subscription).select("value"), table=names[target])])
    return union_all([spark.table(names[target]).select(F.lit(target).alias("target"), "event_timestamp", "event_name", "event_version", "date")
                      for _, _, target in consumers])


def stream_strict_consumers(spark: SparkSession, folder: str) -> DataFrame:
    """Every ingested key in strict mode: which consumers halted, and what each has written."""
    t = Tables(spark, folder)
    root = t.run_folder("stream-strict")
    todo = t.ingested()
    for _ in range(2):  # a restarted consumer halts at the same message
        queries = [start_ingest_stream(spark, None, p.schema, root, messages=t.message_stream(p.subscription), on_error="fail")[0] for p in todo]
        halted = failures(queries)
    for error in halted.values():
        if STOPPED not in str(error):
            raise error
    rows = []
    for n, p in enumerate(todo):
        path = StreamPaths(root, p.key).accepted
        rows.append((p.key, n in halted, read_table(spark, path, p.schema).count() if path_kind(spark, path) else 0))
    return spark.createDataFrame(rows, "schema_key string, halted boolean, n_written bigint")


def merge_streamed_table(messages: DataFrame, schema: Schema, root: str) -> DataFrame:
    """Ingest a stream of messages into a table under ``root``, then merge the files of each date.

    Returns ``date, n_rows, n_files_before, n_files_after``.  Later calls go on with the stream.
    """
    spark, path, columns = messages.sparkSession, f"{root}/{schema.key}", table_schema(schema)
    _run_twice(lambda: [start_parts(ingest(messages, schema).accepted, path, f"{root}/_checkpoint", f"{schema.job_name}-parts")])
    before = {r["date"]: r["n_files"] for r in date_files(spark, path).collect()}
    merge_parts(spark, path, columns)
    after = {r["date"]: r["n_files"] for r in date_files(spark, path).collect()}
    files = spark.createDataFrame([(date, n, after[date]) for date, n in before.items()], "date date, n_files_before bigint, n_files_after bigint")
    rows = read_parts(spark, path, columns).groupBy("date").agg(F.count("*").alias("n_rows"))
    return rows.join(F.broadcast(files), "date").select("date", "n_rows", "n_files_before", "n_files_after")


def _accepted_stream(t: Tables, key: str) -> DataFrame:
    s = t.schema(key)
    return ingest(t.message_stream(s.default_subscription), s).accepted


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    root = t.run_folder("stream-daily-sales")
    result = daily_sales(_accepted_stream(t, "sale_complete_v1"))
    _run_twice(lambda: [start_overwriting(result, f"{root}/result", f"{root}/_checkpoint", "daily-sales")])
    return spark.read.parquet(f"{root}/result").select("date", "n_sales", "revenue")


def stream_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    root = t.run_folder("stream-hourly-sales")
    result = hourly_sales(_accepted_stream(t, "sale_complete_v1"))
    _run_twice(lambda: [start_overwriting(result, f"{root}/result", f"{root}/_checkpoint", "hourly-sales")])
    return spark.read.parquet(f"{root}/result").select("window_start", "n_sales", "revenue")


def stream_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running rejects per (schema_key, reason) over the streams of all ingested keys."""
    t = Tables(spark, folder)
    root = t.run_folder("stream-reject-counts")
    rejects = union_all([ingest(t.message_stream(p.subscription), p.schema).rejected.select("schema_key", "reason")
                         for p in t.ingested()])
    result = rejects.groupBy("schema_key", "reason").agg(F.count(F.lit(1)).alias("n"))
    _run_twice(lambda: [start_overwriting(result, f"{root}/result", f"{root}/_checkpoint", "reject-counts")])
    return spark.read.parquet(f"{root}/result").select("schema_key", "reason", "n")


def stream_dedup_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    root = t.run_folder("stream-dedup-sales")
    schema = t.schema("sale_complete_v1")
    accepted = _accepted_stream(t, "sale_complete_v1")
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, ROCKSDB)
    try:
        _run_twice(lambda: [start_dedup(accepted, f"{root}/out", f"{root}/_checkpoint", "dedup-sales")])
    finally:
        spark.conf.set(setting, before)
    return read_table(spark, f"{root}/out", schema)
