"""Page views in order of time: visits, and the view that came before each sale.

Every user's events are first settled within stretches of time, so that a user with a
large share of all rows is spread over many tasks.  Only what matters beyond a stretch, its
sessions or its last view, then meets in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP = "30 minutes"
STRETCH = "1 hour"


def _instants(views: DataFrame) -> DataFrame:
    """One row per user and instant: its distinct messages, and the least page by code point."""
    known = views.where("user_id IS NOT NULL").select("user_id", F.col("event_timestamp").alias("at"), "message_id", "page_url")
    by_message = known.groupBy("user_id", "at", "message_id").agg(F.min("page_url").alias("page_url"))
    return by_message.groupBy("user_id", "at").agg(F.count("message_id").alias("n_views"), F.min("page_url").alias("page_url"))


def _stretch(at: str, length: str):
    return F.window(at, length)["start"]


def page_view_sessions(views: DataFrame, gap: str = GAP, stretch: str = STRETCH) -> DataFrame:
    """Visits of each user, which end after more than ``gap`` without a view.

    Views without a user are left out.  Redeliveries of a message count once.
    """
    parts = _instants(views).withColumn("stretch", _stretch("at", stretch)).groupBy("user_id", "stretch", F.session_window("at", gap)).agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.sum("n_views").alias("n_views"),
        F.min_by("page_url", "at").alias("entry_url"), F.max_by("page_url", "at").alias("exit_url"))
    user = Window.partitionBy("user_id").orderBy("started_at")
    begins = F.coalesce(F.col("started_at") - F.lag("ended_at").over(user) > F.expr(f"INTERVAL {gap}"), F.lit(True))
    numbered = parts.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(user))
    return numbered.groupBy("user_id", "visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_views").alias("n_views"),
        F.min_by("entry_url", "started_at").alias("entry_url"), F.max_by("exit_url", "ended_at").alias("exit_url")).drop("visit")


def attribute_sales(sales: DataFrame, views: DataFrame, stretch: str = STRETCH) -> DataFrame:
    """Adds ``viewed_at`` and ``page_url``: the user's latest view at or before each sale's ``sold_at``.

    ``sales`` keeps all its rows and columns.  Both are null where the user is null or had no
    view before.  Of several views at one instant the least page by code point counts.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in sales.columns])
    seen = _instants(views).select("user_id", "at", _stretch("at", stretch).alias("stretch"), F.struct(F.col("at").alias("viewed_at"), "page_url").alias("view"))
    sold = sales.select("user_id", F.col("sold_at").alias("at"), row.alias("sale")).withColumn("stretch", _stretch("at", stretch))
    # The last view before each stretch with sales is put in front of it.
    marks = seen.groupBy("user_id", "stretch").agg(F.max("view").alias("view"), F.lit(0).alias("sales")).unionByName(
        sold.where("user_id IS NOT NULL").groupBy("user_id", "stretch").agg(F.lit(None).cast(seen.schema["view"].dataType).alias("view"), F.count("*").cast("int").alias("sales")))
    earlier = marks.groupBy("user_id", "stretch").agg(F.max("view").alias("own"), F.sum("sales").alias("sales"))
    past = Window.partitionBy("user_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = earlier.withColumn("view", F.max("own").over(past)).where("sales > 0 AND view IS NOT NULL")
    events = seen.unionByName(earlier.select("user_id", F.col("view.viewed_at").alias("at"), "stretch", "view")).withColumn("sale", F.lit(None).cast(sold.schema["sale"].dataType))
    events = events.unionByName(sold.where("user_id IS NOT NULL").withColumn("view", F.lit(None).cast(seen.schema["view"].dataType)))
    so_far = Window.partitionBy("user_id", "stretch").orderBy("at", F.col("sale").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("view", F.last("view", ignorenulls=True).over(so_far)).where("sale IS NOT NULL").select("sale.*", "view.viewed_at", "view.page_url")
    nobody = sales.where("user_id IS NULL").select("*", F.lit(None).cast("timestamp").alias("viewed_at"), F.lit(None).cast("string").alias("page_url"))
    return found.unionByName(nobody)
