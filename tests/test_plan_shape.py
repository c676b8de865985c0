"""The ingestion plan parses each message once, stays narrow and JVM-side, and prunes columns."""

import os

from eventgate.jobs.common import Tables
from eventgate.plans.ingest import ingest
from eventgate.sources import read_messages


def _plans(df):
    qe = df._jdf.queryExecution()
    return qe.optimizedPlan().toString(), qe.executedPlan().toString()


def test_ingest_plan(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    schema = t.schema("sale_complete_v1")
    messages = read_messages(spark, t.path("messages"), schema.default_subscription)
    ing = ingest(messages, schema)
    for df in (ing.accepted, ing.rejected):
        optimized, physical = _plans(df)
        # One parse of the message; any other reads how a number was written.
        assert optimized.count("parseJson") == 1 + optimized.count("parseJson(replace(replace(regexp_replace(")
        assert "Exchange" not in physical
        assert "ArrowEvalPython" not in physical and "BatchEvalPython" not in physical
    optimized, physical = _plans(ing.accepted)
    assert "ordering_key" not in physical.split("FileScan")[1].split("]")[0]
    assert "PushedFilters: [IsNotNull(subscription), EqualTo(subscription,sale_complete_subscription)]" in physical


def test_report_pre_aggregates(spark, data_dir):
    from eventgate.plans.reports import daily_sales
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    schema = t.schema("sale_complete_v1")
    messages = read_messages(spark, t.path("messages"), schema.default_subscription)
    physical = _plans(daily_sales(ingest(messages, schema).accepted))[1]
    assert physical.count("HashAggregate") >= 2 and physical.count("Exchange") == 1


def test_batch_is_spread_over_the_tasks_asked_for(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    assert read_messages(spark, t.path("messages"), "sale_complete_subscription", partitions=7).rdd.getNumPartitions() == 7
