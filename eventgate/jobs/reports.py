"""Report jobs over ingested rows and verdicts.

Reports over "ingested keys" cover every catalogue key that is valid and whose
default subscription exists; each key's branch reads only its own subscription.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import reports as R
from ..plans.drafts import draft_fields
from .common import Tables, union_all


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_sales(Tables(spark, folder).ingest("sale_complete_v1").accepted)


def daily_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_registrations(Tables(spark, folder).ingest("registration_v1").accepted)


def daily_page_views(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_page_views(Tables(spark, folder).ingest("page_view_v1").accepted)


def daily_revenue_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_revenue_by_currency(Tables(spark, folder).ingest("sale_complete_v2").accepted)


def top_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_buyers(Tables(spark, folder).ingest("sale_complete_v1").accepted)


def late_events_by_day(spark: SparkSession, folder: str) -> DataFrame:
    ing = Tables(spark, folder).ingest("sale_complete_v1", keep=("message_id", "publish_time"))
    return R.late_events_by_day(ing.accepted)


def version_rollout_by_day(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.version_rollout_by_day(t.ingest("sale_complete_v1").accepted, t.ingest("sale_complete_v2").accepted)


def _per_ingested_key(t: Tables, build) -> DataFrame:
    frames = [build(p) for p in t.ingested()]
    return union_all(frames)


def foreign_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _per_ingested_key(t, lambda p: R.foreign_envelopes(t.ingest(p.key).accepted, p.schema))


def missing_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _per_ingested_key(t, lambda p: R.field_counts(t.messages(p.subscription), p.schema, "missing"))


def field_type_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _per_ingested_key(t, lambda p: R.field_counts(t.messages(p.subscription), p.schema, "mismatch"))


def null_rate_by_field(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _per_ingested_key(t, lambda p: R.field_counts(t.messages(p.subscription), p.schema, "null"))


def undeclared_members(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _per_ingested_key(t, lambda p: R.undeclared_members(t.messages(p.subscription), p.schema))


def acceptance_by_day(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _per_ingested_key(
        t, lambda p: R.acceptance_by_day(t.ingest(p.key, keep=("message_id", "publish_time")).gated, p.schema)
    )


def _per_subscription(t: Tables, build) -> DataFrame:
    """One frame per subscription, built from its messages and all schemas that read them."""
    return union_all([build(t.messages(name), schemas) for name, schemas in t.subscribed().items()])


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _per_subscription(Tables(spark, folder), R.rejects_by_reason)


def rejects_by_producer_app(spark: SparkSession, folder: str) -> DataFrame:
    return _per_subscription(Tables(spark, folder), R.rejects_by_producer_app)


def dead_letter_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Hand undeliverable messages to the dead-letter topics of their subscriptions, one folder for each topic."""
    t = Tables(spark, folder)
    topics = t.subscriptions().where("dead_letter_topic IS NOT NULL").select("subscription", "dead_letter_topic")
    named = {r["subscription"]: r["dead_letter_topic"] for r in topics.collect()}
    letters = [R.undeliverable(t.messages(name), schemas).withColumn("dead_letter_topic", F.lit(named[name]))
               for name, schemas in t.subscribed().items() if name in named]
    columns = ["dead_letter_topic", "subscription", "message_id", "value", "n_deliveries", "first_received_at"]
    if not letters:
        return t.messages().where("false").select(F.lit("").alias(columns[0]), *columns[1:4], F.lit(0).cast("bigint").alias(columns[4]), F.col("received_at").alias(columns[5]))
    out = t.run_folder("dead-letters")
    union_all(letters).write.partitionBy("dead_letter_topic").parquet(out)
    return spark.read.schema(union_all(letters).schema).parquet(out).select(columns)


def draft_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """A draft for every subscription that no catalogue key reads by default."""
    t = Tables(spark, folder)
    covered = {s.default_subscription for s in t.schemas.values()}
    orphans = [r["subscription"] for r in t.subscriptions().select("subscription").collect() if r["subscription"] not in covered]
    return draft_fields(t.messages().where(F.col("subscription").isin(orphans)))
