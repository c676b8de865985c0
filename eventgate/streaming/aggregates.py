"""Stateful streaming reports over the ingestion stream.

Running counts live in the checkpointed state store.  Results are written with
``foreachBatch`` as a full overwrite of a small result table per micro-batch, so a
replayed batch after a restart rewrites the same rows.  No watermark is used:
these reports must count every row however late; their state is one row per
date, hour or (key, reason), which stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.reports import revenue

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def hourly_sales(accepted: DataFrame, amount: str = "column_1") -> DataFrame:
    """Per UTC hour of event time: accepted rows and summed amount."""
    return accepted.groupBy(F.window("event_timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_sales"), revenue(F.col(amount)).alias("revenue")
    ).select(F.col("w.start").alias("window_start"), "n_sales", "revenue")


def start_overwriting(result: DataFrame, path: str, checkpoint: str, name: str, trigger: str | None = "availableNow") -> StreamingQuery:
    """Run a streaming aggregate in complete mode, rewriting ``path`` after each batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    w = result.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint).queryName(name)
    if trigger in (None, "availableNow"):
        w = w.trigger(availableNow=True)
    else:
        w = w.trigger(processingTime=trigger)
    return w.start()


def start_dedup(accepted: DataFrame, path: str, checkpoint: str, name: str, trigger: str | None = "availableNow") -> StreamingQuery:
    """Append each message id once to a date-partitioned table, across batches and restarts.

    The seen ids are streaming deduplication state in the checkpoint (RocksDB when
    configured, which keeps large state on local disk rather than in memory).
    """
    deduped = accepted.dropDuplicates(["message_id"])
    w = (
        deduped.writeStream.format("parquet").outputMode("append").partitionBy("date")
        .option("checkpointLocation", checkpoint).queryName(name)
    )
    w = w.trigger(availableNow=True) if trigger in (None, "availableNow") else w.trigger(processingTime=trigger)
    return w.start(path)
