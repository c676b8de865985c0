"""Named and strict stream consumers, and erasure that is stopped half-way."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventgate.jobs import streams
from eventgate.jobs.common import Tables
from eventgate.operators.rules import RAISING
from eventgate.plans.ingest import ingest
from eventgate.streaming.ingest import StreamPaths, failures, start_ingest_stream

from .cases import BASE, SALE_V1, message


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.01"))


def test_named_consumers_fill_their_tables(spark, tables):
    got = Counter(tuple(r) for r in streams.stream_named_consumers(spark, tables.folder).collect())
    want = Counter()
    for key, subscription, target in streams.NAMED_CONSUMERS:
        rows = ingest(tables.messages(subscription), tables.schema(key)).accepted
        want.update((target, *r) for r in rows.select("event_timestamp", "event_name", "event_version", "date").collect())
    assert got == want


def test_strict_consumers_halt_where_a_message_raises(spark, tables):
    got = {r["schema_key"]: (r["halted"], r["n_written"]) for r in streams.stream_strict_consumers(spark, tables.folder).collect()}
    for p in tables.ingested():
        gated = tables.ingest(p.key).gated
        halted = gated.where(F.col("reason").isin(*RAISING)).count() > 0
        accepted = gated.where("reason IS NULL").count()
        assert got[p.key][0] == halted and (got[p.key][1] <= accepted if halted else got[p.key][1] == accepted)


def test_a_strict_stream_commits_whole_batches_and_halts_again(spark, scratch):
    land = lambda value: spark.createDataFrame([(value,)], "value binary").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    land(BASE)
    messages = spark.readStream.schema("value binary").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    start = lambda: list(start_ingest_stream(spark, None, SALE_V1, f"{scratch}/out", messages=messages, on_error="fail"))
    assert not failures(start())
    land(message({"event_version": "0"}))  # dropped, doesn't halt
    land(message({"date": "null"}))
    for _ in range(2):
        (error,) = failures(start()).values()
        assert "sale_complete_v1: bad_date" in str(error)
    assert spark.read.parquet(StreamPaths(f"{scratch}/out", SALE_V1.key).accepted).count() == 1


def _rows(df):
    return Counter(map(tuple, df.collect()))
