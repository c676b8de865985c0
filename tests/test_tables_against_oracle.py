"""Every message of every ingestible key, judged by Spark and by the plain-Python rules."""

import os

import pytest
from pyspark.sql import functions as F

from eventgate.jobs.common import Tables
from eventgate.plans.backfill import ingest_archive

from .verdict_oracle import verdict

SF = "sf0.01"


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, SF))


def _fields(schema):
    return [(f.name, f.type) for f in schema.fields]


@pytest.mark.parametrize("key", ["sale_complete_v1", "sale_complete_v2", "registration_v1", "page_view_v1", "ping_v1"])
def test_reason_of_every_message(tables, key):
    ing = tables.ingest(key, keep=("message_id", "received_at", "value"))
    rows = ing.gated.select("message_id", "value", "reason").collect()
    fields = _fields(ing.schema)
    wrong = [(r["message_id"], r["reason"], verdict(bytes(r["value"]), fields)[0]) for r in rows
             if r["reason"] != verdict(bytes(r["value"]), fields)[0]]
    assert rows and not wrong[:5]


def test_accepted_values_match(tables):
    ing = tables.ingest("sale_complete_v1", keep=("message_id", "value"))
    acc = ing.accepted.select(
        "value", F.unix_micros("event_timestamp").alias("event_timestamp"), "event_name", "event_version",
        "user_id", "transaction_id", "column_1", F.unix_micros("column_2").alias("column_2"), "column_3", "date",
    ).collect()
    fields = _fields(ing.schema)
    assert acc
    for r in acc:
        reason, want = verdict(bytes(r["value"]), fields)
        assert reason is None
        got = r.asDict()
        got.pop("value")
        assert got == want


def test_local_zone_reasons(tables):
    ing = tables.ingest("sale_complete_v1", tz="America/Sao_Paulo", keep=("message_id", "value"))
    fields = _fields(ing.schema)
    for r in ing.gated.select("value", "reason").collect():
        assert r["reason"] == verdict(bytes(r["value"]), fields, tz="America/Sao_Paulo")[0]


def test_archive_lines(tables):
    schema = tables.schema("sale_complete_v1")
    g = ingest_archive(tables.archive_lines(), schema).gated.select("line", "reason").collect()
    fields = _fields(schema)
    assert g
    for r in g:
        assert r["reason"] == verdict(r["line"], fields, is_text=True)[0]
