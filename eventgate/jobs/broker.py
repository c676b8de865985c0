"""Jobs over broker deliveries: repeats, delays, hot keys, sizes, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import approx as A
from ..plans import broker as B
from .common import Tables, union_all


def redelivery_counts(spark: SparkSession, folder: str) -> DataFrame:
    return B.redelivery_counts(Tables(spark, folder).messages())


def publisher_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return B.publisher_duplicates(Tables(spark, folder).messages())


def delivery_delay_by_subscription(spark: SparkSession, folder: str) -> DataFrame:
    return B.delivery_delay_by_subscription(Tables(spark, folder).messages())


def hot_key_share(spark: SparkSession, folder: str) -> DataFrame:
    return B.hot_key_share(Tables(spark, folder).messages())


def orphan_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.orphan_subscriptions(t.subscriptions(), t.catalogue(), t.messages())


def payload_size_by_subscription(spark: SparkSession, folder: str) -> DataFrame:
    return B.payload_size_by_subscription(Tables(spark, folder).messages())


def approx_daily_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_daily_buyers(Tables(spark, folder).ingest("sale_complete_v1").accepted)


def approx_delivery_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_delivery_delay_quantiles(Tables(spark, folder).messages())


def approx_sale_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_sale_amount_quantiles(Tables(spark, folder).ingest("sale_complete_v1").accepted)


def approx_heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_heavy_users(Tables(spark, folder).messages())


def sample_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    rejects = union_all([t.ingest(p.key).rejected for p in t.ingested()])
    return A.sample_rejects_by_reason(rejects)


def delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.delivery_gaps(t.subscriptions(), t.messages())


def late_delivery_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects of every ingested key, and how many came after the acknowledgement deadline."""
    t = Tables(spark, folder)
    deadlines = {r["subscription"]: r["ack_deadline_s"] for r in t.subscriptions().collect()}
    return union_all([B.late_rejects(t.messages(p.subscription), t.ingest(p.key).rejected, p.key, deadlines[p.subscription]) for p in t.ingested()])
