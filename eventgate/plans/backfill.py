"""Backfill of JSON-lines files exported before the live stream.

Each line is one message text (already decoded), gated with the schema named by
its folder: ``archive/<schema_key>/dt=<YYYY-MM-DD>/<file>.jsonl``.  Accepted rows go to
a location apart from the streaming sink, since a file sink owns its folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import Schema
from ..session import new_run_folder
from ..sinks.tables import append_rejects, append_table
from .ingest import Ingested, ingest

ARCHIVE_KEY = "(^|/)archive/([^/]+)/"
ARCHIVE_DAY = "/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def archive_key(path: Column) -> Column:
    """Schema key of an exported file: the folder after ``archive/``."""
    return F.regexp_extract(path, ARCHIVE_KEY, 2)


def archive_day(path: Column) -> Column:
    """Day folder of an exported file: the value after ``dt=``."""
    return F.try_to_date(F.regexp_extract(path, ARCHIVE_DAY, 1), "yyyy-MM-dd")


def reexported_files(lines: DataFrame) -> DataFrame:
    """Per file its lines and, in ``same_as``, the least path that holds the same lines in the same folder.

    The least path itself has null there, so files with null hold every export once.  Files are
    matched by fingerprints that don't depend on the order of rows, then compared line by line.
    """
    line = F.struct("line_no", "line")
    files = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.xxhash64(line).cast("decimal(38,0)")).alias("total"), F.bit_xor(F.xxhash64("line", "line_no")).alias("mix"))
    alike = [F.regexp_extract("path", "(?s)^(.*/)", 1).alias("folder"), "n_lines", "total", "mix"]
    first = files.groupBy(*alike).agg(F.min("path").alias("first"), F.count(F.lit(1)).alias("files")).where("files > 1").drop("files")
    matched = files.select("path", *alike).join(first, ["folder", "n_lines", "total", "mix"]).where("path <> first").select("path", "first", "n_lines")
    originals = lines.select(F.col("path").alias("first"), "line_no", "line")
    same = lines.join(matched, "path").join(originals, ["first", "line_no", "line"]).groupBy("path", "first", "n_lines").agg(F.count(F.lit(1)).alias("equal"))
    return files.select("path", "n_lines").join(same.where("equal = n_lines").select("path", F.col("first").alias("same_as")), "path", "left")


def ingest_archive(lines: DataFrame, schema: Schema, *, tz: str = "UTC") -> Ingested:
    """Gate the lines of ``schema``'s folder; rows keep ``path`` and ``line_no``."""
    own = lines.where(archive_key(F.col("path")) == F.lit(schema.key))
    return ingest(own, schema, tz=tz, text="line", keep=("path", "line_no"), reject_keep=("path", "line_no"))


def backfill_archive(spark: SparkSession, lines: DataFrame, schemas: dict[str, Schema], root: str, *, tz: str = "UTC") -> DataFrame:
    """Ingest all exported files into ``<root>/<key>`` and ``<root>/rejects``.

    Returns lines, accepted and rejected per (schema_key, dt), counted in the written
    tables.  Lines under a folder that names no valid catalogue key are all rejected,
    with the reason ``unknown_key``.
    """
    valid = [s for s in schemas.values() if s.problem() is None]
    keys = {r[0] for r in lines.select(archive_key(F.col("path"))).distinct().collect()}  # one per folder
    rejects = f"{root.rstrip('/')}/rejects"
    parts = []
    for s in (s for s in valid if s.key in keys):
        ing = ingest_archive(lines, s, tz=tz)
        append_table(ing.accepted, f"{root.rstrip('/')}/{s.key}")
        append_rejects(ing.rejected, rejects, s.key)
        parts.append(read_backfill(spark, f"{root.rstrip('/')}/{s.key}", s, by_day_folder=False).select("path", F.lit(True).alias("ok")))
    for key in sorted(keys - {s.key for s in valid}):
        unknown = lines.where(archive_key(F.col("path")) == F.lit(key)).select(
            "path", "line_no", F.lit(key).alias("schema_key"), F.lit("unknown_key").alias("reason"), F.lit(key).alias("detail"), "line")
        append_rejects(unknown, rejects, key)
    if not keys:
        parts.append(lines.select("path", F.lit(True).alias("ok")))
    else:
        parts.append(spark.read.schema("path string").parquet(rejects).select("path", F.lit(False).alias("ok")))
    judged = parts[0]
    for p in parts[1:]:
        judged = judged.unionByName(p)
    return judged.groupBy(archive_key(F.col("path")).alias("schema_key"), archive_day(F.col("path")).alias("dt")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("ok"), True)).alias("n_accepted"),
        F.count(F.when(~F.col("ok"), True)).alias("n_rejected"),
    )


LEDGER_SCHEMA = T.StructType([T.StructField("dt", T.DateType(), True), T.StructField("n_rows", T.LongType(), True)])


def committed_days(spark: SparkSession, ledger: str) -> set:
    try:
        return {r["dt"] for r in spark.read.schema(LEDGER_SCHEMA).parquet(ledger).select("dt").collect()}
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return set()
        raise


def stage_by_day(spark: SparkSession, lines: DataFrame, schema: Schema, staging: str, done: set) -> DataFrame:
    """The key's lines of all days but ``done``, written once by day folder and read back.

    Later per-day jobs then read one partition each instead of scanning every line again.
    """
    own = lines.where(archive_key(F.col("path")) == F.lit(schema.key)).withColumn("dt", archive_day(F.col("path")))
    if done:
        own = own.where(F.col("dt").isNull() | ~F.col("dt").isin(*done))
    own.write.partitionBy("dt").parquet(staging)
    staged = T.StructType(list(lines.schema.fields) + [T.StructField("dt", T.DateType(), True)])
    return spark.read.schema(staged).parquet(staging)


def backfill_days(
    spark: SparkSession,
    lines: DataFrame,
    schema: Schema,
    target: str,
    *,
    tz: str = "UTC",
    rejects: str | None = None,
    stop_after: int | None = None,
) -> list:
    """Backfill ``schema``'s day folders one at a time, in ascending date order.

    Each day is written whole into ``<target>/dt=<day>`` with dynamic partition
    overwrite, then recorded in ``<target>/_committed_days``.  A run takes the days from its input and skips recorded
    ones, so after a stop it resumes at the first uncommitted day; a day written but
    not yet recorded is simply rewritten whole.  ``stop_after`` ends the run after that
    many newly committed days.  Returns the days committed by this run.
    """
    base = target.rstrip("/")
    ledger = f"{base}/_committed_days"
    own = stage_by_day(spark, lines, schema, new_run_folder(spark, "staged-lines"), committed_days(spark, ledger))
    # The work list: one entry per day folder (a calendar's worth, not data).
    found = [r["dt"] for r in own.select("dt").distinct().collect()]
    if None in found:
        raise ValueError(f"{schema.key}: some lines have no valid dt=YYYY-MM-DD folder in their path")
    ran = []
    for day in sorted(found):
        if stop_after is not None and len(ran) >= stop_after:
            break
        ing = ingest(own.where(F.col("dt") == F.lit(day)), schema, tz=tz, text="line",
                     keep=("path", "line_no", "dt"), reject_keep=("path", "line_no"))
        (
            ing.accepted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("dt").parquet(target)
        )
        if rejects is not None:
            # A folder for each day, so that a day that is written again has its rejects once.
            ing.rejected.drop("schema_key").write.mode("overwrite").parquet(f"{rejects}/schema_key={schema.key}/dt={day}")
        spark.createDataFrame([(day, None)], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
        ran.append(day)
    return ran


def read_backfill(spark: SparkSession, target: str, schema: Schema, *, by_day_folder: bool = True) -> DataFrame:
    """Backfilled rows with declared types: ``path``, ``line_no``, then the declared fields."""
    keep = [T.StructField("path", T.StringType(), True), T.StructField("line_no", T.LongType(), True)]
    extra = [T.StructField("dt", T.DateType(), True)] if by_day_folder else []
    full = T.StructType(keep + list(schema.struct().fields) + extra)
    cols = [f.name for f in keep] + schema.names
    return spark.read.schema(full).parquet(target).select(*cols)
