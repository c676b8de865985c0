"""Shards of documents laid out along a Hilbert curve over their metadata.

Each metadata column is cut into 32 steps at its quantiles, and the steps are the
coordinates of a cell on the curve.  Documents sorted by their place on the curve are
near each other in every column at once, so a filter on any of them skips most files.
The sorted sequence is cut into runs of nearly equal bytes: ``pieces`` runs make up one
shard, and each run is sorted and written by one task.

Where the runs begin is worked out from keys and sizes alone; the documents themselves
are shuffled once.  Nulls come first in each column.  Documents in one cell follow each
other by a hash of their id, so a cell with many documents is cut like any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventgate.llm.storage import read_table, stored
from eventgate.session import new_run_folder

STEP_BITS = 5
SHARDS = 24
PIECES = 16


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``coordinates`` (values below ``2**bits``)."""
    x = coordinates.astype(np.int64).T.copy()
    dims = len(x)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(dims):
            flip = (x[i] & q) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(flip, q - 1, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, q - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            index = index << 1 | (x[i] >> b & 1)
    return index


def _bounds(docs: DataFrame, column: Column, kind: T.DataType) -> list:
    """Values at which the steps of a column begin, each step with about as many documents.

    Strings and bytes are ranked whole, by a running count over their distinct values.
    """
    most = 2**STEP_BITS
    if isinstance(kind, (T.StringType, T.BinaryType)):
        values = docs.groupBy(column.alias("key")).agg(F.count("*").alias("size")).where("key IS NOT NULL")
        starts = [start for start, _ in _run_starts(values, most)]
        return starts if len(starts) < most else starts[1:]
    steps = [i / most for i in range(1, most)]
    return sorted(set(docs.agg(F.percentile_approx(column.cast("double"), steps, 10_000)).first()[0] or []))


def _curve_key(docs: DataFrame, dims: Sequence[tuple[Column, T.DataType]], id_col: str) -> Column:
    """40 bits or fewer for the cell, then 23 bits that spread the documents of a cell."""
    codes = []
    for column, kind in dims:
        value = column if isinstance(kind, (T.StringType, T.BinaryType)) else column.cast("double")
        codes.append(sum((F.coalesce(value >= F.lit(b), F.lit(False)).cast("int") for b in _bounds(docs, column, kind)), F.lit(0)))

    @F.pandas_udf(T.LongType())
    def place(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in parts:
            yield pd.Series(hilbert_index(np.column_stack([np.asarray(c) for c in columns]), STEP_BITS))

    return F.shiftleft(place(*codes), 23).bitwiseOR(F.shiftrightunsigned(F.xxhash64(id_col), 41))


def _run_starts(keys: DataFrame, runs: int) -> list[tuple]:
    """First key and number of every run that has rows; each run spans about the same sum of ``size``."""
    spark = keys.sparkSession
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = stored(
        keys.repartitionByRange(tasks, "key").sortWithinPartitions("key")
        .select("key", "size", F.monotonically_increasing_id().alias("at")), "shard-order")
    task = F.shiftright("at", 33)
    sums = ordered.groupBy(task.alias("task")).agg(F.sum("size").alias("bytes"))
    before = F.sum("bytes").over(Window.orderBy("task")) - F.col("bytes")
    bases = sums.select("task", before.alias("base"), F.sum("bytes").over(Window.partitionBy()).alias("total"))
    up_to = F.sum("size").over(Window.partitionBy("task").orderBy("at")) - F.col("size")
    run = F.floor((F.col("base") + F.col("up_to")) * F.lit(runs) / F.col("total"))
    placed = ordered.withColumn("task", task).withColumn("up_to", up_to).join(F.broadcast(bases), "task")
    starts = placed.groupBy(run.alias("run")).agg(F.min("key").alias("start"))
    return sorted((r["start"], r["run"]) for r in starts.collect())


def write_shards(docs: DataFrame, path: str, dims: Sequence[str] = ("source", "lang"), shards: int = SHARDS, pieces: int = PIECES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the documents to ``path`` as one folder per shard and return them as read back.

    Two columns are added: ``shard`` from 0 and ``slot``, the gapless place in the shard.
    Documents of a shard lie in its files in the order of their slots.  ``dims`` and the
    length of the text span the curve.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 8
    key = _curve_key(docs, [*((F.col(d), docs.schema[d].dataType) for d in dims), (size, T.LongType())], id_col)
    keys = stored(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    runs = _run_starts(keys, shards * pieces)
    starts = np.array([start for start, _ in runs[1:]], dtype=np.int64)
    numbers = np.array([run for _, run in runs] or [0], dtype=np.int32)

    @F.pandas_udf(T.IntegerType())
    def run_of(key: pd.Series) -> pd.Series:
        return pd.Series(numbers[np.searchsorted(starts, key.to_numpy(), side="right")])

    counts = {r["run"]: r["count"] for r in keys.select(run_of("key").alias("run")).groupBy("run").count().collect()}
    before = [sum(counts.get(r, 0) for r in range(run - run % pieces, run)) for run in range(shards * pieces)]
    in_run = Window.partitionBy("shard", "run").orderBy("key", F.col(f"row.{id_col}"))
    (
        docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), key.alias("key"))
        .withColumn("run", run_of("key")).withColumn("shard", F.floor(F.col("run") / pieces).cast("int"))
        .withColumn("slot", F.row_number().over(in_run) - 1 + F.element_at(F.lit(before), F.col("run") + 1))
        .select(*(F.col(f"row.`{c}`") for c in docs.columns if c not in ("shard", "slot")), F.col("slot").cast("long").alias("slot"), "shard")
        .write.partitionBy("shard").parquet(path)
    )
    schema = T.StructType([*(f for f in docs.schema.fields if f.name not in ("shard", "slot")), T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    return docs.sparkSession.read.schema(schema).parquet(path)


def shard_layout(spark, folder: str) -> DataFrame:
    """Where each row of ``documents`` lies in 24 shards of nearly equal bytes, read from the written shards."""
    written = write_shards(read_table(spark, folder, "documents"), new_run_folder(spark, "shards"))
    return written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))
