"""Readers of landed broker messages, exported JSON-lines files and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import Schema

# One row per delivery received from a subscription; the payload stays raw bytes.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType(), True),
    T.StructField("subscription", T.StringType(), True),
    T.StructField("publish_time", T.TimestampType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("ordering_key", T.StringType(), True),
    T.StructField("value", T.BinaryType(), True),
])

# One row per line of an exported JSON-lines file.
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

CATALOGUE_SCHEMA = T.StructType([
    T.StructField("schema_key", T.StringType(), True),
    T.StructField(
        "fields",
        T.ArrayType(T.StructType([
            T.StructField("name", T.StringType(), True),
            T.StructField("type", T.StringType(), True),
        ])),
        True,
    ),
])

SUBSCRIPTION_SCHEMA = T.StructType([
    T.StructField("subscription", T.StringType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("created_at", T.TimestampType(), True),
    T.StructField("ack_deadline_s", T.IntegerType(), True),
    T.StructField("dead_letter_topic", T.StringType(), True),
])


def spread(df: DataFrame, partitions: int, keys: tuple[str, ...]) -> DataFrame:
    """Deal the rows out to ``partitions`` tasks by a hash of ``keys``, so a retried task gets the same rows."""
    return df.repartition(partitions, F.xxhash64(*keys))


def read_messages(
    spark: SparkSession,
    path: str | None,
    subscription: str | None = None,
    *,
    streaming: bool = False,
    fmt: str = "parquet",
    columns: list[str] | None = None,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
    schema: T.StructType | None = MESSAGE_SCHEMA,
    **options,
) -> DataFrame:
    """Landed messages with a declared schema, as a batch or as a stream.

    Give no ``schema`` for sources that have their own, such as a broker's; all that
    ingestion needs is a binary column ``value``.
    ``subscription`` keeps one subscription's rows; the filter reaches the Parquet scan.
    Payload bytes are never touched.  A stream picks up files landing in ``path``
    later; ``max_files_per_trigger`` bounds each micro-batch.  ``partitions`` shuffles a
    batch over that many tasks, which helps where one file would keep most cores idle.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(path) if path else reader.load()
    if subscription is not None:
        df = df.where(F.col("subscription") == F.lit(subscription))
    if columns is not None:
        df = df.select(*columns)
    if partitions and not streaming:
        df = spread(df, partitions, ("message_id", "received_at", "subscription"))
    return df


def read_archive_lines(spark: SparkSession, path: str, *, streaming: bool = False) -> DataFrame:
    """Lines of exported JSON-lines files as ``(path, line_no, line)`` rows."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(ARCHIVE_SCHEMA).parquet(path)


def read_jsonl_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw JSON-lines files as ``(path, line_no, line)``: each line as text, numbered per file.

    Each file is read whole and split on line feeds, so a carriage return stays at the
    end of its line and numbering follows the file exactly.  A file is one unit of
    work, as an unsplittable (compressed) file would be anyway.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.input_file_name().alias("path"), F.col("value")
    )
    parts = F.split(F.col("value"), "\n", -1)
    exploded = files.select(
        "path",
        F.size(parts).alias("__n"),
        F.col("value").endswith("\n").alias("__lf"),
        F.posexplode(parts).alias("__pos", "line"),
    )
    # A final line feed ends the last line; it does not start another one.
    keep = ~(F.col("__lf") & (F.col("__pos") == F.col("__n") - 1))
    return exploded.where(keep).select("path", (F.col("__pos") + 1).cast("bigint").alias("line_no"), "line")


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOGUE_SCHEMA).parquet(path)


def read_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUBSCRIPTION_SCHEMA).parquet(path)


def load_catalogue(catalogue: DataFrame) -> dict[str, Schema]:
    """The catalogue as ``{schema_key: Schema}`` on the driver, to build the plans from.

    Column expressions depend on each schema's fields, so the (small) catalogue is
    read to the driver; it has one row for each type of event.
    """
    rows = catalogue.select("schema_key", "fields").collect()
    out: dict[str, Schema] = {}
    for row in rows:
        out[row["schema_key"]] = Schema.of(row["schema_key"], row["fields"] or [])
    return out
