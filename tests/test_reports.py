import math
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from eventgate.functions.quantiles import nearest_rank
from eventgate.jobs import broker as broker_jobs
from eventgate.jobs import ingestion as ingestion_jobs
from eventgate.jobs import reports as report_jobs
from eventgate.jobs.common import Tables
from eventgate.plans import broker as B
from eventgate.plans import catalogue as C
from eventgate.plans.approx import approx_heavy_users, sample_rejects_by_reason

SF = "sf0.01"
TABLES = ("messages", "catalogue", "subscriptions", "archive_lines")


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, SF)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _same(spark_df, sql, duck):
    cols = spark_df.columns
    got = sorted(tuple(_norm(r[c]) for c in cols) for r in spark_df.collect())
    rel = duck.sql(sql)
    want = sorted(tuple(_norm(v) for v in row) for row in rel.fetchall())
    assert got == want


@pytest.mark.parametrize("job,sql", [
    (broker_jobs.redelivery_counts, B.REDELIVERY_COUNTS_SQL),
    (broker_jobs.publisher_duplicates, B.PUBLISHER_DUPLICATES_SQL),
    (broker_jobs.payload_size_by_subscription, B.PAYLOAD_SIZE_BY_SUBSCRIPTION_SQL),
    (broker_jobs.delivery_delay_by_subscription, B.DELIVERY_DELAY_BY_SUBSCRIPTION_SQL),
    (broker_jobs.hot_key_share, B.HOT_KEY_SHARE_SQL),
    (broker_jobs.delivery_gaps, B.DELIVERY_GAPS_SQL),
    (broker_jobs.orphan_subscriptions, B.ORPHAN_SUBSCRIPTIONS_SQL),
    (ingestion_jobs.validate_catalogue_job, C.VALIDATE_CATALOGUE_SQL),
    (ingestion_jobs.consumer_specs_job, C.CONSUMER_SPECS_SQL),
])
def test_matches_reference_sql(spark, folder, duck, job, sql):
    _same(job(spark, folder), sql, duck)


def test_nearest_rank_against_brute_force(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.randint(-5, 3 * 10 ** 12)) for _ in range(3000)]
    rows += [("hot", 42)] * 500 + [("one", -7)] + [("neg", -rnd.randint(0, 10 ** 15)) for _ in range(200)]
    rows += [("huge", rnd.choice([-(2 ** 62), 2 ** 62, 0, 1])) for _ in range(50)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    ps = [0.01, 0.5, 0.9, 0.99, 1.0]
    got = {(r["g"], r["p"]): (r["n"], r["q"]) for r in nearest_rank(df, ["g"], "v", ps).collect()}
    for g in {g for g, _ in rows}:
        vals = sorted(v for gg, v in rows if gg == g)
        for p in ps:
            k = max(1, math.ceil(p * len(vals)))
            assert got[(g, p)] == (len(vals), vals[k - 1])


def test_heavy_users_bounds(spark, folder):
    t = Tables(spark, folder)
    m = t.messages()
    out = {(r[0], r[1]): r[2] for r in approx_heavy_users(m).collect()}
    exact = m.groupBy("subscription", "ordering_key").count().join(
        m.groupBy("subscription").agg(F.count(F.lit(1)).alias("n")), "subscription")
    for r in exact.where(F.col("ordering_key").isNotNull()).collect():
        share = r["count"] / r["n"]
        key = (r["subscription"], r["ordering_key"])
        if share >= 0.01:
            assert abs(out[key] - share) <= 0.05 * share
        if share < 0.005:
            assert key not in out


def test_sample_is_a_sub_multiset_of_rejects(spark, folder):
    t = Tables(spark, folder)
    rejects = t.ingest("sale_complete_v1").rejected
    sample = sample_rejects_by_reason(rejects).collect()
    groups = {}
    for r in rejects.collect():
        groups.setdefault((r["schema_key"], r["reason"]), []).append((r["message_id"], r["received_at"], bytes(r["value"])))
    picked = {}
    for r in sample:
        picked.setdefault((r["schema_key"], r["reason"]), []).append((r["message_id"], r["received_at"], bytes(r["value"])))
    assert set(picked) == set(groups)
    for k, rows in picked.items():
        assert len(rows) == min(20, len(groups[k]))
        for row in set(rows):
            assert rows.count(row) <= groups[k].count(row)


def test_catalogue_report_is_consistent(spark, folder):
    status = {r["schema_key"]: r for r in ingestion_jobs.ingest_catalogue_job(spark, folder).collect()}
    problems = {r["schema_key"]: r["problem"] for r in ingestion_jobs.validate_catalogue_job(spark, folder).collect()}
    assert set(status) == set(problems)
    for k, r in status.items():
        assert (r["status"] == "invalid_schema") == (problems[k] is not None)
        assert r["n_messages"] == r["n_accepted"] + r["n_rejected"]
    reasons = report_jobs.reject_reason_counts(spark, folder).groupBy("schema_key").agg(F.sum("n").alias("n")).collect()
    assert {r["schema_key"]: r["n"] for r in reasons} == {
        k: r["n_rejected"] for k, r in status.items() if r["status"] == "ingested" and r["n_rejected"]}


def test_top_buyers_ranks(spark, folder):
    rows = report_jobs.top_buyers(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["revenue"], r["user_id"]) for r in rows]
    assert keys == sorted(keys)
