"""Streamed tables whose small files can be merged while the stream goes on.

Every micro-batch writes a part of its own, ``part=<number>/date=<day>/``, and so does every
merge.  A merge rewrites whole days, and for those days its part takes the place of all
earlier ones.  A part counts only once its success marker is there.  So a merge or batch
that stops half-way changes nothing, and readers see a merge from one moment to the next.

Parts that were merged stay in place for readers that began before.  ``merged_folders`` lists
them for the clean-up of the store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

#: Batch n writes part n * MERGES; the numbers up to the next batch are left for merges.
MERGES = 1 << 20
TARGET_BYTES = 128 << 20


def start_parts(rows: DataFrame, path: str, checkpoint: str, name: str, trigger: str | None = "availableNow") -> StreamingQuery:
    """Append a stream with a column ``date`` to the table at ``path``.

    A batch that is repeated after a stop replaces its own part, so no row is lost or doubled.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("date").parquet(f"{path}/part={batch_id * MERGES}")

    stream = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).queryName(name)
    return (stream.trigger(availableNow=True) if trigger in (None, "availableNow") else stream.trigger(processingTime=trigger)).start()


def _whole_parts(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the parts that were written to their end."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/part=*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers)
    return sorted(int(status.getPath().getParent().getName().partition("=")[2]) for status in found or [])


def _files(spark: SparkSession, path: str, parts: list[int]) -> DataFrame:
    """``part, date, length`` of every data file; only their names and sizes are read."""
    if not parts:
        return spark.createDataFrame([], "part long, date date, length long")
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load([f"{path}/part={n}" for n in parts])
    place = lambda pattern: F.regexp_extract("path", pattern, 1)
    # A part without rows has a file outside all days.
    return listed.select(place(r"/part=(\d+)/").cast("long").alias("part"), F.expr(r"try_cast(regexp_extract(path, '/date=([^/]+)/', 1) AS date)").alias("date"), "length").where("date IS NOT NULL")


def _last_merges(files: DataFrame) -> DataFrame:
    """``date, since``: the last merge of every merged day."""
    return files.where(F.col("part") % MERGES != 0).groupBy("date").agg(F.max("part").alias("since"))


def _live_files(files: DataFrame) -> DataFrame:
    return files.join(_last_merges(files), "date", "left").where("since IS NULL OR part >= since")


def date_files(spark: SparkSession, path: str) -> DataFrame:
    """``date, n_files, n_bytes``: the data files that hold each day's rows now."""
    return _live_files(_files(spark, path, _whole_parts(spark, path))).groupBy("date").agg(F.count("*").alias("n_files"), F.sum("length").alias("n_bytes"))


def merged_folders(spark: SparkSession, path: str) -> DataFrame:
    """``part, date`` of the folders whose rows a later merge holds; new readers don't need them."""
    files = _files(spark, path, _whole_parts(spark, path))
    return files.join(_last_merges(files), "date").where("part < since").select("part", "date").distinct()


def _live(merges: list[tuple]) -> Column:
    """Condition on the folder names alone, so that Spark leaves out merged files before it reads.

    ``merges`` has a row for every merged day.
    """
    days: dict[int, list] = {}
    for date, since in merges:
        days.setdefault(since, []).append(date)
    live = F.lit(True)
    for since, dates in days.items():
        live = live & ((F.col("part") >= since) | ~F.coalesce(F.col("date").isin(dates), F.lit(False)))
    return live


def _read(spark: SparkSession, path: str, schema: T.StructType, parts: list[int]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    merges = [tuple(r) for r in _last_merges(_files(spark, path, [n for n in parts if n % MERGES])).collect()]
    full = T.StructType([*schema.fields, T.StructField("part", T.LongType())])
    rows = spark.read.schema(full).option("basePath", path).parquet(*(f"{path}/part={n}" for n in parts))
    return rows.where(_live(merges)).select(*schema.fieldNames())


def read_parts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of the table as it is now."""
    return _read(spark, path, schema, _whole_parts(spark, path))


def merge_parts(spark: SparkSession, path: str, schema: T.StructType, target_bytes: int = TARGET_BYTES) -> None:
    """Merge the files of each day into as few as ``target_bytes`` allows.

    Only days with more files than that are rewritten, and only if files have come since their
    last merge.  The stream may go on meanwhile, but only one merge may run at a time.
    """
    parts = _whole_parts(spark, path)
    live = _live_files(_files(spark, path, parts))
    wanted = F.ceil(F.sum("length") / target_bytes).cast("int")
    days = live.groupBy("date").agg(F.count("*").alias("n"), wanted.alias("wanted"), F.max("part").alias("last"), F.first("since").alias("since"))
    todo = {r["date"]: r["wanted"] for r in days.where("n > wanted AND (since IS NULL OR last > since)").collect()}
    if not todo:
        return
    sizes = spark.createDataFrame(list(todo.items()), "date date, _files int")
    rows = _read(spark, path, schema, parts).where(F.col("date").isin(list(todo))).join(F.broadcast(sizes), "date")
    # Rows of one day and file go to one task; there are as many tasks as files.
    dealt = rows.repartition(sum(todo.values()), "date", F.pmod(F.xxhash64(*(c for c in schema.fieldNames() if c != "date")), F.col("_files")))
    dealt.select(*schema.fieldNames()).write.mode("overwrite").partitionBy("date").parquet(f"{path}/part={max(parts) + 1}")
