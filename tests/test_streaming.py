import os

from pyspark.sql import functions as F

from eventgate.jobs.common import Tables
from eventgate.sinks import read_table
from eventgate.streaming.aggregates import hourly_sales, start_dedup, start_overwriting
from eventgate.streaming.ingest import StreamPaths, await_all, start_ingest_stream
from eventgate.plans.ingest import ingest
from eventgate.plans.reports import daily_sales
from eventgate.sources import read_messages


def _land(spark, tables, folder, part):
    """Write a slice of the messages (in landing order) as a new file in ``folder``."""
    m = tables.messages().orderBy("received_at", "message_id")
    n = m.count()
    bounds = [0, n // 3, 2 * n // 3, n]
    from pyspark.sql import Window
    ranked = m.withColumn("__i", F.row_number().over(Window.orderBy("received_at", "message_id")) - 1)
    piece = ranked.where((F.col("__i") >= bounds[part]) & (F.col("__i") < bounds[part + 1])).drop("__i")
    piece.coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_restarts_add_nothing_and_pick_up_new_files(spark, data_dir, scratch):
    tables = Tables(spark, os.path.join(data_dir, "sf0.001"))
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    schema = tables.schema("sale_complete_v1")
    _land(spark, tables, landing, 0)
    await_all(list(start_ingest_stream(spark, landing, schema, root)))
    _land(spark, tables, landing, 1)
    _land(spark, tables, landing, 2)
    for _ in range(2):
        await_all(list(start_ingest_stream(spark, landing, schema, root, max_files_per_trigger=1)))
    batch = ingest(read_messages(spark, landing, schema.default_subscription), schema)
    assert _rows(read_table(spark, StreamPaths(root, schema.key).accepted, schema)) == _rows(batch.accepted)
    rejects = spark.read.parquet(StreamPaths(root, schema.key).rejects)
    assert rejects.count() == batch.rejected.count()


def test_streaming_aggregates_equal_batch(spark, data_dir, scratch):
    tables = Tables(spark, os.path.join(data_dir, "sf0.001"))
    landing = f"{scratch}/landing"
    for part in range(3):
        _land(spark, tables, landing, part)
    schema = tables.schema("sale_complete_v1")
    stream = ingest(read_messages(spark, landing, schema.default_subscription, streaming=True,
                                  max_files_per_trigger=1), schema).accepted
    batch = ingest(read_messages(spark, landing, schema.default_subscription), schema).accepted
    for _ in range(2):
        await_all([start_overwriting(daily_sales(stream), f"{scratch}/daily", f"{scratch}/ck1", "t-daily"),
                   start_overwriting(hourly_sales(stream), f"{scratch}/hourly", f"{scratch}/ck2", "t-hourly"),
                   start_dedup(stream, f"{scratch}/dedup", f"{scratch}/ck3", "t-dedup")])
    assert _rows(spark.read.parquet(f"{scratch}/daily").select("date", "n_sales")) == _rows(
        daily_sales(batch).select("date", "n_sales"))
    assert _rows(spark.read.parquet(f"{scratch}/hourly").select("window_start", "n_sales")) == _rows(
        hourly_sales(batch).select("window_start", "n_sales"))
    dedup = read_table(spark, f"{scratch}/dedup", schema)
    assert dedup.count() == batch.select("message_id").distinct().count()


def test_rejects_stream_reports_live_counts(spark, data_dir, scratch):
    tables = Tables(spark, os.path.join(data_dir, "sf0.001"))
    schema = tables.schema("sale_complete_v1")
    _land(spark, tables, f"{scratch}/landing", 0)
    acc, rej = start_ingest_stream(spark, f"{scratch}/landing", schema, f"{scratch}/out")
    await_all([acc, rej])
    metrics = rej.lastProgress["observedMetrics"]["rejects"].asDict()
    batch = ingest(read_messages(spark, f"{scratch}/landing", schema.default_subscription), schema)
    want = {r["reason"]: r["count"] for r in batch.rejected.groupBy("reason").count().collect()}
    assert {k: v for k, v in metrics.items() if v} == want


def test_table_of_many_files_streams_all_its_rows(spark, data_dir, scratch):
    batch = Tables(spark, os.path.join(data_dir, "sf0.001"))
    folder = f"{scratch}/tables"
    batch.messages().repartition(3).write.parquet(f"{folder}/messages.parquet")
    name = "many_files"
    query = Tables(spark, folder).message_stream().writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table(name).count() == batch.messages().count()
