"""Ingestion jobs: one schema, the whole catalogue, strict and de-duplicating runs.

Each writes its accepted rows to a date-partitioned table named after the schema
key and its rejects to a shared rejects table, in a new folder under the session's
shared root, and returns the accepted table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.catalogue import consumer_specs, ingest_catalogue, validate_catalogue
from ..plans.reports import route_shared_subscription
from ..sinks.dedup import append_new_messages
from ..sinks.erase import erase_rows
from ..sinks.tables import REJECTS_SCHEMA, append_rejects, append_table, read_rejects, read_table, replace_partition, table_schema
from ..plans import visits
from ..plans.ingest import ingest
from .common import Tables, union_all


def ingest_key(spark: SparkSession, folder: str, key: str, *, tz: str = "UTC", on_error: str = "quarantine") -> DataFrame:
    """Ingest one key's default subscription into ``<run>/<key>`` and ``<run>/rejects``."""
    t = Tables(spark, folder)
    ing = t.ingest(key, tz=tz, on_error=on_error)
    run = t.run_folder(f"ingest-{key}")
    append_table(ing.accepted, f"{run}/{key}")
    if on_error == "quarantine":
        append_rejects(ing.rejected, f"{run}/rejects", key)
    return read_table(spark, f"{run}/{key}", ing.schema)


def ingest_sale_complete_v1(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_key(spark, folder, "sale_complete_v1")


def ingest_registration_v1(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_key(spark, folder, "registration_v1")


def ingest_sale_complete_v2(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_key(spark, folder, "sale_complete_v2")


def ingest_page_view_v1(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_key(spark, folder, "page_view_v1")


def ingest_ping_v1(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_key(spark, folder, "ping_v1")


def ingest_sale_complete_v1_local_zone(spark: SparkSession, folder: str, tz: str = "America/Sao_Paulo") -> DataFrame:
    """sale_complete_v1 with the date rule judged in ``tz`` instead of UTC."""
    return ingest_key(spark, folder, "sale_complete_v1", tz=tz)


def ingest_strict_sale_complete_v1(spark: SparkSession, folder: str) -> DataFrame:
    """sale_complete_v1 in fail mode: the first message with a stopping reason fails the
    job before anything is committed, and the error propagates to the caller."""
    return ingest_key(spark, folder, "sale_complete_v1", on_error="fail")


def ingest_dedup_sale_complete_v1(spark: SparkSession, folder: str) -> DataFrame:
    """sale_complete_v1 with one row per message id, also across repeated runs."""
    t = Tables(spark, folder)
    ing = t.ingest("sale_complete_v1")
    target = f"{t.run_folder('ingest-dedup')}/sale_complete_v1"
    append_new_messages(spark, ing.accepted, target, ing.schema)
    # A second run over the same input appends nothing.
    append_new_messages(spark, ing.accepted, target, ing.schema)
    return read_table(spark, target, ing.schema)


def ingest_catalogue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every catalogue key concurrently; report status and counts per key."""
    t = Tables(spark, folder)
    run = t.run_folder("ingest-catalogue")
    return ingest_catalogue(spark, t.schemas, t.subscriptions(), t.messages, run)


def erase_user_from(t: Tables, run: str, user: str) -> None:
    """Erase a user's rows from all tables of ``run`` and every reject whose payload names the user."""
    for p in t.ingested():
        if "user_id" in p.schema.names:
            path = f"{run}/{p.key}"
            erase_rows(t.spark, path, table_schema(p.schema), f"{run}/_erased/{p.key}", F.col("user_id") == user)
    named = F.contains(F.col("value"), F.lit(user.encode()))
    erase_rows(t.spark, f"{run}/rejects", REJECTS_SCHEMA, f"{run}/_erased/rejects", named, "schema_key")


def erase_user(spark: SparkSession, folder: str, user: str = "u-5a1d0e7b9c3f2468") -> DataFrame:
    """Ingest the catalogue, erase one user (by default the load-test account) and report per key what went and what is left."""
    t = Tables(spark, folder)
    run = t.run_folder("erase-user")
    before = ingest_catalogue(spark, t.schemas, t.subscriptions(), t.messages, run).where("status = 'ingested'")
    erase_user_from(t, run, user)
    rejects = {r["schema_key"]: r["count"] for r in read_rejects(spark, f"{run}/rejects").groupBy("schema_key").count().collect()}
    rows = []
    for r in before.collect():
        kept, left = read_table(spark, f"{run}/{r['schema_key']}", t.schema(r["schema_key"])).count(), rejects.get(r["schema_key"], 0)
        rows.append((r["schema_key"], r["n_accepted"] - kept, kept, r["n_rejected"] - left, left))
    return spark.createDataFrame(rows, "schema_key string, n_erased bigint, n_kept bigint, n_rejects_erased bigint, n_rejects_kept bigint")


def _views(t: Tables) -> DataFrame:
    return t.ingest("page_view_v1").accepted.select("message_id", "user_id", "event_timestamp", "page_url")


def page_view_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return visits.page_view_sessions(_views(Tables(spark, folder)))


def purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted sale of both schema versions with the page that its buyer viewed last."""
    t = Tables(spark, folder)
    sales = union_all([t.ingest(key).accepted.select(F.lit(key).alias("schema_key"), "message_id", "user_id", F.col("event_timestamp").alias("sold_at"))
                       for key in ("sale_complete_v1", "sale_complete_v2")])
    return visits.attribute_sales(sales, _views(t))


def validate_catalogue_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_catalogue(Tables(spark, folder).catalogue())


def consumer_specs_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return consumer_specs(t.catalogue(), t.subscriptions())


def replay_rejects_into_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Replay sale_complete_v1's missing_field rejects, from the rejects table, under v2."""
    t = Tables(spark, folder)
    v1 = t.ingest("sale_complete_v1")
    run = t.run_folder("replay-v2")
    append_rejects(v1.rejected, f"{run}/rejects", "sale_complete_v1")
    stored = read_rejects(spark, f"{run}/rejects")
    replay = stored.where((F.col("schema_key") == "sale_complete_v1") & (F.col("reason") == "missing_field"))
    v2 = ingest(replay, t.schema("sale_complete_v2"))
    append_table(v2.accepted, f"{run}/sale_complete_v2")
    return read_table(spark, f"{run}/sale_complete_v2", v2.schema)


def route_shared_subscription_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    schemas = [t.schema("sale_complete_v1"), t.schema("sale_complete_v2")]
    return route_shared_subscription(t.messages("sale_complete_subscription"), schemas)


def replace_date_partition(spark: SparkSession, folder: str, target: str, day: str = "2026-03-15") -> DataFrame:
    """Re-ingest one partition date of sale_complete_v1 into ``target``, replacing only it.

    Safe to re-run: the partition ends up holding exactly the freshly ingested rows of
    that date, whatever it held before.  Returns the partition read back.
    """
    t = Tables(spark, folder)
    ing = t.ingest("sale_complete_v1")
    replace_partition(ing.accepted, target, "date", day)
    return read_table(spark, target, ing.schema).where(F.col("date") == F.lit(day).cast("date"))
