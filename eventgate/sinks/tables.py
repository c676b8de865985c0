"""Sinks: date-partitioned Parquet tables for accepted rows, one shared rejects table.

Batch writes go through Spark's file commit protocol: a failed job commits nothing.
Streaming writes use the file sink, whose log makes restarts exactly-once; a batch
job must not append into a streaming sink's folder (readers would not see it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import Schema

REJECTS_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("schema_key", T.StringType(), True),
    T.StructField("reason", T.StringType(), True),
    T.StructField("detail", T.StringType(), True),
    T.StructField("value", T.BinaryType(), True),
])


def _spread_by_date(df: DataFrame, files_per_date: int | None) -> DataFrame:
    """Optionally cluster rows by date so each date gets about ``files_per_date`` files.

    Without it every task writes one file per date it touches.  With it rows are
    shuffled on (date, a hash bucket), so a large date is still spread over several
    tasks and no task receives a whole date.
    """
    if not files_per_date:
        return df
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns if c != "date"]), F.lit(files_per_date))
    return df.repartition(F.col("date"), bucket)


def rebalanced(df: DataFrame, column: str) -> DataFrame:
    """Cluster rows by ``column`` before a partitioned write, with sizes left to AQE.

    Without it every task writes one small file per date it touches (tasks x dates
    files).  The rebalance hint shuffles on the column and lets adaptive execution
    split a large date over several tasks and merge small ones, so files come out
    near the advisory partition size whatever the skew between dates.
    """
    return df.hint("rebalance", F.col(column))


def append_table(
    df: DataFrame,
    path: str,
    *,
    files_per_date: int | None = None,
    partition_by: str = "date",
    rebalance: bool = True,
) -> None:
    """Append rows to a Parquet table partitioned by ``partition_by``; never rewrites old rows.

    ``rebalance`` (default) sizes the output files with one shuffle; ``files_per_date``
    instead fixes the number of files per date; with neither, each task writes its own
    files directly (no shuffle).
    """
    if files_per_date:
        df = _spread_by_date(df, files_per_date)
    elif rebalance and not df.isStreaming:
        df = rebalanced(df, partition_by)
    df.write.mode("append").partitionBy(partition_by).parquet(path)


def table_schema(schema: Schema, keep: T.StructType | None = None) -> T.StructType:
    """Columns of an accepted-rows table: what was kept of each message (its id), then the declared fields."""
    fields = list(keep.fields) if keep is not None else [T.StructField("message_id", T.LongType(), True)]
    return T.StructType(fields + list(schema.struct().fields))


def read_table(spark: SparkSession, path: str, schema: Schema, keep: T.StructType | None = None) -> DataFrame:
    """Read an accepted-rows table back with the declared types; ``date`` comes from the folders."""
    full = table_schema(schema, keep)
    names = [f.name for f in full.fields]
    return spark.read.schema(full).parquet(path).select(*names)


def replace_partition(df: DataFrame, path: str, column: str, value) -> None:
    """Overwrite exactly one partition of a partitioned table, leaving all others.

    Only the rows of ``df`` in that partition are written.  Dynamic partition
    overwrite replaces just the partitions the job writes, so re-running the same job
    gives the same table, and a failed job leaves the old partition in place.  Without any
    rows for the partition, its old rows go too.
    """
    only = df.where(F.col(column) == F.lit(value))
    if only.isEmpty():
        # A dynamic overwrite leaves partitions without new rows as they are.
        only.drop(column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")
        return
    (
        only.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def append_rejects(rejected: DataFrame, path: str, schema_key: str) -> None:
    """Append one key's rejected messages to the rejects table shared by all keys.

    The table is partitioned by ``schema_key`` and each key's job writes only its own
    partition folder, so ingestions of different keys can append at the same time
    without sharing a commit area.
    """
    rows = rejected.where(F.col("schema_key") == F.lit(schema_key)).drop("schema_key")
    rows.write.mode("append").parquet(f"{path.rstrip('/')}/schema_key={schema_key}")


def read_rejects(spark: SparkSession, path: str, schema: T.StructType = REJECTS_SCHEMA) -> DataFrame:
    names = [f.name for f in schema.fields]
    return spark.read.schema(schema).parquet(path).select(*names)
