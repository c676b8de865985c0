"""Approximate reports: sketches with bounded memory per group, for very large input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .broker import delay_micros

# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def approx_daily_buyers(accepted: DataFrame) -> DataFrame:
    """Per date: estimated distinct non-null user_id (HyperLogLog++, ~1% error)."""
    return accepted.groupBy("date").agg(
        F.approx_count_distinct("user_id", rsd=DISTINCT_RSD).cast("bigint").alias("n_buyers")
    )


def approx_delivery_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Per subscription: exact row count and approximate p50/p90/p99 receipt delay (s).

    Each estimate is an actual delay value; the sketch keeps a bounded summary per
    group in each task and merges summaries, so a hot subscription costs no more.
    """
    d = messages.select("subscription", delay_micros(messages).alias("delay_us"))
    q = F.percentile_approx("delay_us", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return d.groupBy("subscription").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "subscription", "n",
        (F.col("q")[0] / F.lit(1e6)).alias("p50_s"),
        (F.col("q")[1] / F.lit(1e6)).alias("p90_s"),
        (F.col("q")[2] / F.lit(1e6)).alias("p99_s"),
    )


def approx_sale_amount_quantiles(accepted: DataFrame, amount: str = "column_1") -> DataFrame:
    """Per date: count of non-null amounts and approximate p50/p90 (actual values)."""
    q = F.percentile_approx(amount, [0.5, 0.9], QUANTILE_ACCURACY)
    return accepted.where(F.col(amount).isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_heavy_users(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per subscription: ordering keys carrying at least ``min_share`` of its rows.

    Counts per (subscription, key) are partially aggregated in each task, so the
    shuffle carries one partial count per key and task; shares are then exact,
    which is within any error bound.
    """
    per_key = messages.groupBy("subscription", "ordering_key").agg(F.count(F.lit(1)).alias("k"))
    totals = per_key.groupBy("subscription").agg(F.sum("k").alias("n"))
    share = per_key.where(F.col("ordering_key").isNotNull()).join(totals, "subscription")
    share = share.select("subscription", "ordering_key", (F.col("k") / F.col("n")).alias("est_share"))
    return share.where(F.col("est_share") >= F.lit(min_share))


def sample_rejects_by_reason(rejects: DataFrame, per_group: int = 20, seed: int = 17) -> DataFrame:
    """Up to ``per_group`` rejects per (schema_key, reason), drawn without replacement.

    Rows are ordered by a hash of their content and the seed, so a retried task draws
    the same rows.  ``row_number() <= k`` becomes a per-task group limit before the
    shuffle, so a huge group ships at most ``k`` rows per task.
    """
    key = F.xxhash64(F.col("message_id"), F.col("received_at"), F.col("value"), F.lit(seed))
    w = Window.partitionBy("schema_key", "reason").orderBy(key)
    return (
        rejects.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") <= per_group)
        .select("schema_key", "reason", "message_id", "received_at", "value")
    )
