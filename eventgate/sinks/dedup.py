"""Append-once sink keyed by message id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import Schema
from ..session import new_run_folder, path_kind
from .tables import append_table, read_table


def append_new_messages(spark: SparkSession, accepted: DataFrame, target: str, schema: Schema) -> None:
    """Append each message id at most once to a date-partitioned table.

    Deliveries of one message id carry the same payload, hence the same date, so the
    check against earlier runs joins on (date, message_id).  The input is written to a
    folder of its own first: then its dates are known, and only their partitions of the
    target are read, however long its history.  Duplicates within the input are removed
    with a partially aggregated ``dropDuplicates``.
    """
    fresh = accepted.dropDuplicates(["message_id"])
    if path_kind(spark, target):
        staged = new_run_folder(spark, "new-messages")
        append_table(fresh, staged)
        fresh = spark.read.schema(fresh.schema).parquet(staged)
        dates = [r["date"] for r in fresh.select("date").distinct().collect()]
        seen = read_table(spark, target, schema).where(F.col("date").isin(dates)).select("date", "message_id")
        fresh = fresh.join(seen, ["date", "message_id"], "left_anti")
    append_table(fresh.select(accepted.columns), target)
