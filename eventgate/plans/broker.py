"""Statistics of the broker deliveries themselves: repeats, delays, keys and sizes.

These read only message metadata and payload lengths, never parse payloads, and
are grouped aggregations with partial aggregation before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.quantiles import nearest_rank
from .catalogue import default_subscription_column


def delay_micros(messages: DataFrame):
    return F.unix_micros("received_at") - F.unix_micros("publish_time")


def redelivery_counts(messages: DataFrame) -> DataFrame:
    """Per subscription: rows, distinct message ids, ids delivered more than once."""
    per_id = messages.groupBy("subscription", "message_id").agg(F.count(F.lit(1)).alias("k"))
    return per_id.groupBy("subscription").agg(
        F.sum("k").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("k") > 1, True)).alias("n_redelivered"),
    )


def publisher_duplicates(messages: DataFrame) -> DataFrame:
    """Payloads published under more than one message id within a subscription.

    Payloads are told apart by their SHA-256 digest and length, so their bytes never leave
    the task that reads them, and counts are partially aggregated before each shuffle.
    """
    payload = ["subscription", "digest", "length"]
    d = messages.select("subscription", "message_id", F.unhex(F.sha2("value", 256)).alias("digest"), F.octet_length("value").alias("length"))
    per_id = d.groupBy(*payload, "message_id").agg(F.count(F.lit(1)).alias("k"))
    groups = per_id.groupBy(*payload).agg(
        F.min("message_id").alias("first_message_id"),
        F.count(F.lit(1)).alias("n_ids"),
        F.sum("k").cast("bigint").alias("n_rows"),
    )
    return groups.where(F.col("n_ids") > 1).select("subscription", "first_message_id", "n_ids", "n_rows")


def delivery_delay_by_subscription(messages: DataFrame) -> DataFrame:
    """Per subscription: rows and exact nearest-rank p50 and p99 of receipt delay (s)."""
    d = messages.select("subscription", delay_micros(messages).alias("delay_us"))
    q = nearest_rank(d, ["subscription"], "delay_us", [0.5, 0.99])
    return q.groupBy("subscription").agg(
        F.first("n").alias("n"),
        (F.max(F.when(F.col("p") == 0.5, F.col("q"))) / F.lit(1e6)).alias("p50_s"),
        (F.max(F.when(F.col("p") == 0.99, F.col("q"))) / F.lit(1e6)).alias("p99_s"),
    )


def hot_key_share(messages: DataFrame) -> DataFrame:
    """Per subscription: the ordering key with most rows (ties: smallest), its share."""
    per_key = messages.groupBy("subscription", "ordering_key").agg(F.count(F.lit(1)).alias("k"))
    totals = per_key.groupBy("subscription").agg(F.sum("k").cast("bigint").alias("n_rows"))
    best = per_key.where(F.col("ordering_key").isNotNull()).groupBy("subscription").agg(
        F.min(F.struct((-F.col("k")).alias("neg"), F.col("ordering_key").alias("key"))).alias("top")
    )
    return best.join(totals, "subscription").select(
        "subscription",
        F.col("top.key").alias("top_key"),
        (-F.col("top.neg")).cast("bigint").alias("n_key"),
        "n_rows",
        ((-F.col("top.neg")) / F.col("n_rows")).alias("share"),
    )


def orphan_subscriptions(subscriptions: DataFrame, catalogue: DataFrame, messages: DataFrame) -> DataFrame:
    """Subscriptions that are no catalogue key's default, with their message counts."""
    defaults = catalogue.select(default_subscription_column(F.col("schema_key")).alias("subscription")).distinct()
    orphans = subscriptions.join(defaults, "subscription", "left_anti").select("subscription", "topic")
    counts = messages.groupBy("subscription").agg(F.count(F.lit(1)).alias("n_rows"))
    return orphans.join(counts, "subscription", "left").select(
        "subscription", "topic", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")
    )


def payload_size_by_subscription(messages: DataFrame) -> DataFrame:
    """Per subscription: rows and total, average and largest payload size in bytes."""
    size = F.octet_length("value")
    return messages.groupBy("subscription").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(size).cast("bigint").alias("total_bytes"),
        (F.sum(size) / F.count(F.lit(1))).alias("avg_bytes"),
        F.max(size).cast("bigint").alias("max_bytes"),
    )


def delivery_gaps(subscriptions: DataFrame, messages: DataFrame) -> DataFrame:
    """Per subscription: messages of its topic since its creation, and those it never received.

    The span from first to last missing message is what to replay.
    """
    topics = subscriptions.select("subscription", "topic")
    published = messages.join(topics, "subscription").groupBy("topic", "message_id").agg(
        F.min("publish_time").alias("at"), F.collect_set("subscription").alias("received_by"))
    owed = published.join(subscriptions.select("subscription", "topic", "created_at"), "topic").where("at >= created_at")
    missing = F.when(~F.array_contains("received_by", F.col("subscription")), F.col("at"))
    gaps = owed.groupBy("subscription").agg(
        F.count(F.lit(1)).alias("n_owed"), F.count(missing).alias("n_missing"),
        F.min(missing).alias("first_missing_at"), F.max(missing).alias("last_missing_at"))
    return topics.join(gaps, "subscription", "left").select(
        "subscription", "topic", F.coalesce("n_owed", F.lit(0)).alias("n_owed"), F.coalesce("n_missing", F.lit(0)).alias("n_missing"),
        "first_missing_at", "last_missing_at")


def late_rejects(messages: DataFrame, rejected: DataFrame, schema_key: str, ack_deadline_s: int | None) -> DataFrame:
    """One row for a key: its rejects, their messages, and rejects after the deadline.

    The deadline runs from a message's first delivery, so late rejects point to
    redelivery and not to the producer.  ``messages`` are those of one subscription.
    """
    first = messages.groupBy(F.col("message_id").alias("id")).agg(F.min(F.unix_micros("received_at")).alias("first"))
    waited = F.unix_micros("received_at") - F.col("first")
    late = waited > F.lit(ack_deadline_s).cast("long") * 1_000_000
    per_message = rejected.join(first, F.col("message_id").eqNullSafe(F.col("id"))).groupBy("message_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(late, True)).alias("late"))
    return per_message.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rejected"), F.count("message_id").alias("n_messages"), F.coalesce(F.sum("late"), F.lit(0)).alias("n_late"),
    ).select(F.lit(schema_key).alias("schema_key"), "n_rejected", "n_messages", "n_late")


# Reference SQL (DuckDB, tables registered as views) stating the same results.
REDELIVERY_COUNTS_SQL = """
select subscription, count(*) as n_rows, count(distinct message_id) as n_messages,
       count(distinct case when k > 1 then message_id end) as n_redelivered
from (select subscription, message_id, count(*) over (partition by subscription, message_id) as k from messages)
group by subscription
"""

PUBLISHER_DUPLICATES_SQL = """
select subscription, min(message_id) as first_message_id, count(distinct message_id) as n_ids, count(*) as n_rows
from messages group by subscription, value having count(distinct message_id) > 1
"""

PAYLOAD_SIZE_BY_SUBSCRIPTION_SQL = """
select subscription, count(*) as n, sum(octet_length(value)) as total_bytes,
       sum(octet_length(value)) / count(*) as avg_bytes, max(octet_length(value)) as max_bytes
from messages group by subscription
"""

DELIVERY_DELAY_BY_SUBSCRIPTION_SQL = """
with d as (
  select subscription, (epoch_us(received_at) - epoch_us(publish_time)) / 1e6 as delay_s from messages
), r as (
  select subscription, delay_s, count(*) over (partition by subscription) as n,
         row_number() over (partition by subscription order by delay_s) as rk from d
)
select subscription, any_value(n) as n,
       min(case when rk >= ceil(0.5 * n) then delay_s end) as p50_s,
       min(case when rk >= ceil(0.99 * n) then delay_s end) as p99_s
from r group by subscription
"""

HOT_KEY_SHARE_SQL = """
with k as (select subscription, ordering_key, count(*) as c from messages group by all),
t as (select subscription, sum(c) as n_rows from k group by all),
b as (select subscription, arg_min(ordering_key, (-c, ordering_key)) as top_key, max(c) as n_key
      from k where ordering_key is not null group by all)
select b.subscription, top_key, n_key, n_rows, n_key / n_rows as share from b join t using (subscription)
"""

ORPHAN_SUBSCRIPTIONS_SQL = """
select s.subscription, s.topic, (select count(*) from messages m where m.subscription = s.subscription) as n_rows
from subscriptions s
where s.subscription not in (
  select regexp_extract(schema_key, '^(.*)_[^_]*$', 1) || '_subscription' from catalogue)
"""

DELIVERY_GAPS_SQL = """
with published as (
  select topic, message_id, min(publish_time) as at from messages join subscriptions using (subscription) group by topic, message_id
), owed as (
  select s.subscription, p.at, not exists (
    select 1 from messages m where m.subscription = s.subscription and m.message_id = p.message_id) as missing
  from subscriptions s join published p on p.topic = s.topic and p.at >= s.created_at
)
select s.subscription, s.topic, count(o.at) as n_owed, count(case when o.missing then 1 end) as n_missing,
       min(case when o.missing then o.at end) as first_missing_at, max(case when o.missing then o.at end) as last_missing_at
from subscriptions s left join owed o using (subscription)
group by s.subscription, s.topic
"""
