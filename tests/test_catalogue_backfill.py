"""Jobs over all schema keys: exported files and independent ingestions.  Lines written out here are made up for the test."""

import datetime as dt
import json
from collections import Counter

import pytest

from eventgate.jobs import backfill as jobs
from eventgate.jobs.broker import late_delivery_rejects
from eventgate.jobs.common import Tables
from eventgate.jobs.operators import discard_log_job
from eventgate.plans.backfill import backfill_archive, backfill_days
from eventgate.plans.catalogue import IngestionError, ingest_catalogue
from eventgate.schema import Schema
from eventgate.sources.messages import ARCHIVE_SCHEMA, MESSAGE_SCHEMA, SUBSCRIPTION_SCHEMA

from .verdict_oracle import verdict

ENVELOPE = [("event_timestamp", "TIMESTAMP"), ("event_name", "STRING"), ("event_version", "INTEGER"), ("date", "DATE")]
GOOD = json.dumps({"event_timestamp": 1614600000.5, "event_name": "x", "event_version": 1, "date": "2021-03-01"})


def test_exported_files_are_written_and_counted(spark, scratch):
    lines = [("archive/a_v1/dt=2021-03-01/f.jsonl", 1, GOOD), ("archive/a_v1/dt=2021-03-01/f.jsonl", 2, ""),
             ("archive/a_v1/dt=2021-03-02/f.jsonl", 1, GOOD), ("archive/other/dt=2021-03-01/f.jsonl", 1, GOOD)]
    schemas = {k: Schema.of(k, ENVELOPE) for k in ("a_v1", "b_v1")}
    got = backfill_archive(spark, spark.createDataFrame(lines, ARCHIVE_SCHEMA), schemas, scratch).collect()
    day = dt.date(2021, 3, 1)
    assert sorted(map(tuple, got)) == [("a_v1", day, 2, 1, 1), ("a_v1", dt.date(2021, 3, 2), 1, 1, 0), ("other", day, 1, 0, 1)]
    assert spark.read.parquet(f"{scratch}/a_v1").count() == 2
    assert {(r["schema_key"], r["reason"], r["line"]) for r in spark.read.parquet(f"{scratch}/rejects").collect()} == {
        ("a_v1", "malformed_json", ""), ("other", "unknown_key", GOOD)}


def test_one_failing_key_leaves_the_others(spark, scratch):
    schemas = {k: Schema.of(k, ENVELOPE) for k in ("a_v1", "b_v1")}
    subscriptions = spark.createDataFrame([(f"{k}_subscription", "t", None, 10, None) for k in "ab"], SUBSCRIPTION_SCHEMA)
    messages = spark.createDataFrame([(1, "a_subscription", None, None, None, bytearray(GOOD.encode()))], MESSAGE_SCHEMA)

    def messages_for(subscription):
        if subscription.startswith("b"):
            raise OSError("no such source")
        return messages

    with pytest.raises(IngestionError, match="b_v1: no such source") as caught:
        ingest_catalogue(spark, schemas, subscriptions, messages_for, scratch)
    assert sorted(map(tuple, caught.value.report.collect())) == [("a_v1", "ingested", 1, 1, 0), ("b_v1", "failed", 0, 0, 0)]


def test_archive_counts_follow_the_rules(spark, data_dir):
    tables = Tables(spark, f"{data_dir}/sf0.001")
    fields = {r["schema_key"]: [(f["name"], f["type"]) for f in r["fields"]] for r in tables.catalogue().collect()}
    want = {}
    for r in tables.archive_lines().collect():
        _, key, day, _ = r["path"].split("/")
        counts = want.setdefault((key, dt.date.fromisoformat(day[3:])), [0, 0, 0])
        counts[0] += 1
        counts[1 if verdict(r["line"], fields[key], is_text=True)[0] is None else 2] += 1
    got = {(r[0], r[1]): list(r[2:]) for r in jobs.backfill_archive(spark, tables.folder).collect()}
    assert got == want


def test_rejects_are_counted_by_reason_while_written(spark, data_dir, caplog):
    caplog.set_level("INFO", logger="eventgate.jobs.operators")
    reasons = Counter(r["reason"] for r in discard_log_job(spark, f"{data_dir}/sf0.001").collect())
    assert reasons and all(f"'{reason}': {n}" in caplog.text for reason, n in reasons.items())


def test_late_rejects_are_counted_from_the_first_delivery(spark, data_dir):
    tables = Tables(spark, f"{data_dir}/sf0.001")
    deadline = {r["subscription"]: dt.timedelta(seconds=r["ack_deadline_s"]) for r in tables.subscriptions().collect()}
    rows, first, want = tables.messages().collect(), {}, {}
    for r in rows:
        at = (r["subscription"], r["message_id"])
        first[at] = min(first.get(at, r["received_at"]), r["received_at"])
    for p in tables.ingested():
        fields = [(f.name, f.type) for f in p.schema.fields]
        bad = [r for r in rows if r["subscription"] == p.subscription and verdict(bytes(r["value"]), fields)[0]]
        late = sum(r["received_at"] - first[p.subscription, r["message_id"]] > deadline[p.subscription] for r in bad)
        want[p.key] = (len(bad), len({r["message_id"] for r in bad}), late)
    assert {r[0]: tuple(r[1:]) for r in late_delivery_rejects(spark, tables.folder).collect()} == want


def test_a_day_that_is_backfilled_again_has_its_rejects_once(spark, scratch):
    lines = [(f"archive/a_v1/dt=2021-03-0{day}/f.jsonl", n, text) for day in (1, 2) for n, text in enumerate((GOOD, "[]", "{"), 1)]
    table = spark.createDataFrame(lines, ARCHIVE_SCHEMA)
    days = [dt.date(2021, 3, 1), dt.date(2021, 3, 2)]
    # The second target has no record of any day, as after a stop before a day is recorded.
    assert backfill_days(spark, table, Schema.of("a_v1", ENVELOPE), f"{scratch}/first", rejects=f"{scratch}/rejects", stop_after=1) == days[:1]
    assert backfill_days(spark, table, Schema.of("a_v1", ENVELOPE), f"{scratch}/second", rejects=f"{scratch}/rejects") == days
    rows = spark.read.parquet(f"{scratch}/rejects").select("schema_key", "dt", "line_no", "reason").collect()
    assert Counter(map(tuple, rows)) == Counter(("a_v1", day, n, reason) for day in days for n, reason in ((2, "not_an_object"), (3, "malformed_json")))
