"""Reports over ingested rows and verdicts.

Every report is a grouped aggregation with map-side partial aggregation, so a hot
key (a load-test user, one big day) is pre-aggregated in each task before the
shuffle and never gathered raw into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_day
from ..operators.members import Evaluation
from ..operators.parse import DOC, fence, with_document
from ..operators.rules import RAISING
from ..schema import Schema


def revenue(c: Column) -> Column:
    return F.coalesce(F.sum(c.cast("double")), F.lit(0.0))


def daily_sales(accepted: DataFrame, amount: str = "column_1") -> DataFrame:
    """Per partition date: accepted rows (``n_sales``) and summed amount (``revenue``)."""
    return accepted.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_sales"), revenue(F.col(amount)).alias("revenue")
    )


def daily_registrations(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_registrations"), F.count("string_2").alias("n_with_string_2")
    )


def daily_page_views(accepted: DataFrame) -> DataFrame:
    """Views, distinct non-null viewers and total viewing time per partition date.

    The distinct count is exact; Spark plans it as a two-level aggregation on
    (date, user_id), partially aggregated before each shuffle.
    """
    return accepted.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_views"),
        F.countDistinct("user_id").alias("n_users"),
        F.coalesce(F.sum(F.col("duration_ms").cast("decimal(38,0)")).try_cast("bigint"), F.when(F.count("duration_ms") == 0, 0)).alias("total_duration_ms"),
    )


def daily_revenue_by_currency(accepted: DataFrame) -> DataFrame:
    """Per date and currency as written (null is its own group): count and summed amount."""
    return accepted.groupBy("date", "currency").agg(
        F.count(F.lit(1)).alias("n"), revenue(F.col("amount")).alias("revenue")
    )


def top_buyers(accepted: DataFrame, k: int = 10, amount: str = "column_1") -> DataFrame:
    """The ``k`` users with most revenue (ties by user_id), ranked 1..k.

    A per-user aggregate followed by a global top-k: Spark runs the top-k in each
    task and merges only ``k`` rows per task.
    """
    per_user = accepted.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_sales"), revenue(F.col(amount)).alias("revenue")
    )
    top = per_user.orderBy(F.col("revenue").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "n_sales", "revenue")


def late_events_by_day(accepted: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per date: rows, rows published more than ``late_after_s`` after event time, max delay.

    ``accepted`` must carry ``publish_time`` beside the typed fields.
    """
    delay = (F.unix_micros("publish_time") - F.unix_micros("event_timestamp")) / F.lit(1e6)
    return accepted.withColumn("delay_s", delay).groupBy("date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("delay_s") > F.lit(late_after_s), True)).alias("n_late"),
        F.max("delay_s").alias("max_delay_s"),
    )


def version_rollout_by_day(v1: DataFrame, v2: DataFrame) -> DataFrame:
    """Per date: accepted rows under each of two versions of one event (0 when none)."""
    both = v1.select("date", F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        v2.select("date", F.lit(0).alias("a"), F.lit(1).alias("b"))
    )
    return both.groupBy("date").agg(
        F.sum("a").cast("bigint").alias("n_v1"), F.sum("b").cast("bigint").alias("n_v2")
    )


def foreign_envelopes(accepted: DataFrame, schema: Schema) -> DataFrame:
    """Accepted rows whose envelope names another event or version than the key."""
    wrong = F.col("event_name") != F.lit(schema.event)
    if schema.version is not None:
        wrong = wrong | (F.col("event_version") != F.lit(schema.version))
    return (
        accepted.where(wrong)
        .groupBy("event_name", "event_version")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(schema.key).alias("schema_key"), "event_name", "event_version", "n")
    )


def field_counts(messages: DataFrame, schema: Schema, kind: str, *, value: str = "value", text: str | None = None) -> DataFrame:
    """Per declared field of ``schema``, one of three quality counts over its messages.

    - ``missing``: object messages, and those lacking the member (``n_objects``, ``n_missing``);
    - ``mismatch``: complete objects, and those whose value does not fit
      (``n_checked``, ``n_mismatch``);
    - ``null``: accepted rows, and those where the typed field is null (``n_rows``, ``n_null``).

    One aggregation over all fields at once, then unpivoted; zero counts are kept.
    """
    ev = Evaluation(schema)
    df = ev.prepare(with_document(messages, value=value, text=text))
    if kind == "missing":
        base = df.where(ev.is_object)
        flags = [(f.name, ev[f.name].absent) for f in schema.fields]
        names = ("n_objects", "n_missing")
    elif kind == "mismatch":
        base = df.where(ev.is_object & ~ev.any_missing())
        flags = [(f.name, ~ev.fits(f.name)) for f in schema.fields]
        names = ("n_checked", "n_mismatch")
    elif kind == "null":
        base = df.where(ev.reason().isNull())
        flags = [(f.name, ev.value(f.name).isNull()) for f in schema.fields]
        names = ("n_rows", "n_null")
    else:
        raise ValueError(kind)
    aggs = [F.count(F.lit(1)).alias("__n")] + [
        F.count(F.when(c, True)).alias(f"__c{i}") for i, (_, c) in enumerate(flags)
    ]
    agg = base.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(n).alias("field"), F.col("__n").alias(names[0]), F.col(f"__c{i}").alias(names[1]))
        for i, (n, _) in enumerate(flags)
    ])
    return agg.select(F.lit(schema.key).alias("schema_key"), F.inline(rows))


def undeclared_members(messages: DataFrame, schema: Schema, *, value: str = "value", text: str | None = None) -> DataFrame:
    """Per top-level member name not declared by ``schema``: object messages carrying it."""
    ev = Evaluation(schema)
    df = with_document(messages, value=value, text=text)
    df = ev.prepare(df)
    keys = F.map_keys(F.try_variant_get(F.col("__eg_doc"), "$", "map<string,variant>"))
    declared = F.array(*[F.lit(n) for n in schema.names])
    members = df.where(ev.is_object).select(F.explode(F.array_except(keys, declared)).alias("member"))
    return members.groupBy("member").agg(F.count(F.lit(1)).alias("n_messages")).select(
        F.lit(schema.key).alias("schema_key"), "member", "n_messages"
    )


def acceptance_by_day(gated: DataFrame, schema: Schema) -> DataFrame:
    """Per UTC publish day: messages received and accepted under ``schema``."""
    return gated.groupBy(utc_day(F.col("publish_time")).alias("publish_day")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count(F.when(F.col("reason").isNull(), True)).alias("n_accepted")
    ).select(F.lit(schema.key).alias("schema_key"), "publish_day", "n_messages", "n_accepted")


def reject_reason_counts(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("schema_key", "reason").agg(F.count(F.lit(1)).alias("n"))


def judge_versions(messages: DataFrame, schemas: list[Schema]) -> DataFrame:
    """Add ``verdicts``: for each schema, by key, its key and the ``reason`` it rejects the message for.

    The message is parsed once; each schema's rules then run over the same document.
    """
    df = with_document(messages)
    evs = [Evaluation(s) for s in sorted(schemas, key=lambda s: s.key)]
    for ev in evs:
        df = ev.prepare(df)
    verdicts = F.array(*[F.struct(F.lit(ev.schema.key).alias("schema_key"), ev.reason().alias("reason")) for ev in evs])
    return fence(df, verdicts=verdicts)


def route_shared_subscription(messages: DataFrame, schemas: list[Schema], *, keep=("message_id", "received_at")) -> DataFrame:
    """For each message, the keys (ascending) among ``schemas`` whose gate accepts it."""
    accepting = F.filter("verdicts", lambda v: v["reason"].isNull())
    return judge_versions(messages, schemas).select(*keep, F.transform(accepting, lambda v: v["schema_key"]).alias("accepted_by"))


def undeliverable(messages: DataFrame, schemas: list[Schema]) -> DataFrame:
    """Messages that no schema of their subscription can ever take, one row for each.

    Under every schema their reason is one that stops a strict run.  Deliveries of the same
    message are counted by their times of receipt, so a row that was landed twice counts once.
    """
    hopeless = F.forall("verdicts", lambda v: F.coalesce(v["reason"].isin(*RAISING), F.lit(False)))
    message = ["subscription", "message_id", "value"]
    deliveries = judge_versions(messages, schemas).where(hopeless).select(*message, "received_at").distinct()
    return deliveries.groupBy(*message).agg(F.count("received_at").alias("n_deliveries"), F.min("received_at").alias("first_received_at"))


def rejects_by_producer_app(messages: DataFrame, schemas: list[Schema]) -> DataFrame:
    """Per schema, reason and producing app: rejected messages, and those that no schema accepts.

    The app is the string ``context.app`` of the payload, null where there is none.
    """
    app = F.try_variant_get(F.col(DOC), "$['context']['app']", "variant")
    unclaimed = F.forall("verdicts", lambda v: v["reason"].isNotNull())
    judged = judge_versions(messages, schemas).select(
        F.when(F.schema_of_variant(app) == "STRING", F.try_variant_get(app, "$", "string")).alias("app"), unclaimed.alias("unclaimed"), F.inline("verdicts"))
    return judged.where(F.col("reason").isNotNull()).groupBy("schema_key", "reason", "app").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("unclaimed"), True)).alias("n_unclaimed"))


def rejects_by_reason(messages: DataFrame, schemas: list[Schema]) -> DataFrame:
    """Per schema and reason the number of rejected messages of a subscription that the schemas share."""
    return reject_reason_counts(judge_versions(messages, schemas).select(F.inline("verdicts")).where(F.col("reason").isNotNull()))
