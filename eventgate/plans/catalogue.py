"""Catalogue-level jobs: validate schemas, derive consumer names, ingest every key.

Validation and naming are DataFrame jobs over the catalogue table.  Ingesting the
whole catalogue starts one independent ingestion per valid key, concurrently, each
writing its own date-partitioned table and sharing one rejects table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import DECLARED_TYPES, ENVELOPE, JOB_PREFIX, JOB_SUFFIX, SUBSCRIPTION_SUFFIX, Schema
from ..sinks.tables import append_rejects, append_table
from .ingest import ingest


def _names(fields: Column) -> Column:
    return F.transform(fields, lambda f: f["name"])


def validate_catalogue(catalogue: DataFrame) -> DataFrame:
    """One row per key: ``n_fields``, the first ``problem`` (or NULL) and ``valid``.

    Problems, in order: empty_schema, missing_envelope, duplicate_field, unknown_type.
    Names and type names are compared exactly.
    """
    fields = F.coalesce(F.col("fields"), F.array().cast(catalogue.schema["fields"].dataType))
    names = _names(fields)
    missing_env = ~F.array_contains(names, ENVELOPE[0])
    for e in ENVELOPE[1:]:
        missing_env = missing_env | ~F.array_contains(names, e)
    known = F.array(*[F.lit(t) for t in DECLARED_TYPES])
    unknown = F.exists(fields, lambda f: ~F.array_contains(known, f["type"]) | f["type"].isNull())
    problem = (
        F.when(F.size(fields) == 0, F.lit("empty_schema"))
        .when(missing_env, F.lit("missing_envelope"))
        .when(F.size(F.array_distinct(names)) < F.size(names), F.lit("duplicate_field"))
        .when(unknown, F.lit("unknown_type"))
    )
    return catalogue.select(
        "schema_key",
        F.size(fields).cast("int").alias("n_fields"),
        problem.alias("problem"),
    ).withColumn("valid", F.col("problem").isNull())


def default_subscription_column(key: Column) -> Column:
    """Key up to (not including) its last underscore, plus ``_subscription``."""
    return F.concat(F.regexp_extract(key, "^(.*)_[^_]*$", 1), F.lit(SUBSCRIPTION_SUFFIX))


def consumer_specs(catalogue: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Job name, default subscription, table name and field list per key, and whether
    the subscription exists.  Every key gets a row, valid or not."""
    fields = F.coalesce(F.col("fields"), F.array().cast(catalogue.schema["fields"].dataType))
    specs = catalogue.select(
        "schema_key",
        F.concat(F.lit(JOB_PREFIX), F.regexp_replace("schema_key", "_", "-"), F.lit(JOB_SUFFIX)).alias("job_name"),
        default_subscription_column(F.col("schema_key")).alias("subscription"),
        F.col("schema_key").alias("table_name"),
        F.array_join(F.transform(fields, lambda f: F.concat(f["name"], F.lit(":"), f["type"])), ",").alias("field_list"),
    )
    # Subscriptions are unique by name; a semi-join flag keeps one row per key.
    known = subscriptions.select(F.col("subscription").alias("__sub")).distinct().withColumn("__has", F.lit(True))
    out = specs.join(known, specs["subscription"] == known["__sub"], "left")
    return out.select(
        "schema_key", "job_name", "subscription", "table_name", "field_list",
        F.coalesce(F.col("__has"), F.lit(False)).alias("has_subscription"),
    )


STATUS_SCHEMA = T.StructType([
    T.StructField("schema_key", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("n_messages", T.LongType(), True),
    T.StructField("n_accepted", T.LongType(), True),
    T.StructField("n_rejected", T.LongType(), True),
])


class IngestionError(Exception):
    """Some keys could not be ingested: ``failed`` has their errors, ``report`` every key's counts."""

    def __init__(self, failed: dict[str, Exception], report: DataFrame):
        super().__init__("; ".join(f"{key}: {error}" for key, error in failed.items()))
        self.failed = failed
        self.report = report


@dataclass
class Plan:
    """What ``ingest_catalogue`` will do for one key."""

    key: str
    status: str
    schema: Schema | None
    subscription: str


def plan_catalogue(schemas: dict[str, Schema], subscription_names: set[str]) -> list[Plan]:
    """Check every schema before anything runs and decide each key's status."""
    plans = []
    for key, schema in schemas.items():
        sub = schema.default_subscription
        if schema.problem() is not None:
            plans.append(Plan(key, "invalid_schema", None, sub))
        elif sub not in subscription_names:
            plans.append(Plan(key, "no_subscription", None, sub))
        else:
            plans.append(Plan(key, "ingested", schema, sub))
    return plans


def ingested_keys(plans: list[Plan]) -> list[Plan]:
    return [p for p in plans if p.status == "ingested"]


def subscription_names(subscriptions: DataFrame) -> set[str]:
    """Names of all subscriptions (a configuration table, small by nature)."""
    return {r[0] for r in subscriptions.select("subscription").distinct().collect()}


def ingest_catalogue(
    spark: SparkSession,
    schemas: dict[str, Schema],
    subscriptions: DataFrame,
    messages_for,
    root: str,
    *,
    tz: str = "UTC",
    max_parallel: int = 8,
    files_per_date: int | None = None,
) -> DataFrame:
    """Ingest every valid key from its default subscription into ``<root>/<key>``.

    ``messages_for(subscription)`` returns that subscription's messages.  Rejects of
    all keys go to ``<root>/rejects``.  Each key runs as its own pair of Spark jobs, in
    a thread pool, so keys run concurrently.  If some fail, the others still finish; then
    one ``IngestionError`` names those that failed and holds the report on all keys.  Counts
    are collected with ``observe`` while writing, so nothing is read twice.  Returns one
    row per catalogue key: status, n_messages, n_accepted and n_rejected.
    """
    plans = plan_catalogue(schemas, subscription_names(subscriptions))

    def run(p: Plan) -> tuple[str, int, int]:
        spark.sparkContext.setJobGroup(f"ingest-{p.key}", p.schema.job_name)
        ing = ingest(messages_for(p.subscription), p.schema, tz=tz)
        acc_obs, rej_obs = Observation(f"acc_{p.key}"), Observation(f"rej_{p.key}")
        accepted = ing.accepted.observe(acc_obs, F.count(F.lit(1)).alias("n"))
        rejected = ing.rejected.observe(rej_obs, F.count(F.lit(1)).alias("n"))
        append_table(accepted, f"{root}/{p.key}", files_per_date=files_per_date)
        append_rejects(rejected, f"{root}/rejects", p.key)
        return p.key, int(acc_obs.get["n"]), int(rej_obs.get["n"])

    todo = ingested_keys(plans)
    counts: dict[str, tuple[int, int]] = {}
    failed: dict[str, Exception] = {}
    if todo:
        with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(todo)))) as pool:
            started = {p.key: pool.submit(run, p) for p in todo}
        for key, job in started.items():
            if error := job.exception():
                failed[key] = error
            else:
                counts[key] = job.result()[1:]
    rows = []
    for p in plans:
        n_acc, n_rej = counts.get(p.key, (0, 0))
        rows.append((p.key, "failed" if p.key in failed else p.status, n_acc + n_rej, n_acc, n_rej))
    report = spark.createDataFrame(rows, STATUS_SCHEMA)
    if failed:
        raise IngestionError(failed, report)
    return report


# Reference SQL (DuckDB, tables registered as views) stating the same results.
VALIDATE_CATALOGUE_SQL = """
select schema_key, cast(len(fields) as integer) as n_fields,
  case when len(fields) = 0 then 'empty_schema'
       when not (list_contains(list_transform(fields, lambda f: f.name), 'event_timestamp')
             and list_contains(list_transform(fields, lambda f: f.name), 'event_name')
             and list_contains(list_transform(fields, lambda f: f.name), 'event_version')
             and list_contains(list_transform(fields, lambda f: f.name), 'date')) then 'missing_envelope'
       when len(list_distinct(list_transform(fields, lambda f: f.name))) < len(fields) then 'duplicate_field'
       when len(list_filter(fields, lambda f: f.type not in ('STRING','INTEGER','FLOAT','BOOLEAN','TIMESTAMP','DATE'))) > 0
            then 'unknown_type'
  end as problem,
  problem is null as valid
from catalogue
"""

CONSUMER_SPECS_SQL = """
select schema_key,
  'ingest-' || replace(schema_key, '_', '-') || '-to-bigquery' as job_name,
  regexp_extract(schema_key, '^(.*)_[^_]*$', 1) || '_subscription' as subscription,
  schema_key as table_name,
  array_to_string(list_transform(fields, lambda f: f.name || ':' || f.type), ',') as field_list,
  exists (select 1 from subscriptions s
          where s.subscription = regexp_extract(schema_key, '^(.*)_[^_]*$', 1) || '_subscription') as has_subscription
from catalogue
"""
