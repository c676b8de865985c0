"""Jobs over the exported JSON-lines files, alone and together with the live stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import backfill as BF
from ..plans.reports import revenue
from ..sinks.tables import append_rejects, append_table
from .common import Tables

KEY = "sale_complete_v1"


def _archive_accepted(t: Tables) -> DataFrame:
    return BF.ingest_archive(t.archive_lines(), t.schema(KEY)).accepted


def backfill_archive_sale_complete_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows of the exported sale_complete_v1 files, written apart from the live
    sink, with rejected lines in a rejects table; returns the rows with file and line."""
    t = Tables(spark, folder)
    ing = BF.ingest_archive(t.archive_lines(), t.schema(KEY))
    run = t.run_folder("backfill")
    append_table(ing.accepted, f"{run}/{KEY}")
    append_rejects(ing.rejected, f"{run}/rejects", KEY)
    return BF.read_backfill(spark, f"{run}/{KEY}", ing.schema, by_day_folder=False)


def backfill_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every exported file into one table per key and a rejects table; count per day folder."""
    t = Tables(spark, folder)
    return BF.backfill_archive(spark, t.archive_lines(), t.schemas, t.run_folder("backfill-archive"))


def backfill_days_resumable(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill day by day; a first run stops after a few days, a second resumes."""
    t = Tables(spark, folder)
    target = f"{t.run_folder('backfill-days')}/{KEY}"
    lines = t.archive_lines()
    BF.backfill_days(spark, lines, t.schema(KEY), target, stop_after=1)
    BF.backfill_days(spark, lines, t.schema(KEY), target)
    return BF.read_backfill(spark, target, t.schema(KEY))


def daily_sales_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    live = t.ingest(KEY).accepted.select("date", "column_1", F.lit(1).alias("l"), F.lit(0).alias("a"))
    arch = _archive_accepted(t).select("date", "column_1", F.lit(0).alias("l"), F.lit(1).alias("a"))
    return live.unionByName(arch).groupBy("date").agg(
        F.sum("l").cast("bigint").alias("n_live"),
        F.sum("a").cast("bigint").alias("n_archive"),
        revenue(F.col("column_1")).alias("revenue"),
    )


def reexported_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    return BF.reexported_files(Tables(spark, folder).archive_lines())
