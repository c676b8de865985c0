"""Tables of the operators, kept in the cluster's shared folder, and work on them in small batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventgate.session import new_run_folder, table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within this block, Spark passes at most ``rows`` rows at a time to Python.

    Both sides hold a whole batch in memory outside the JVM's heap, so wide rows need
    smaller batches than Spark's default of 10,000 rows.  The session's own setting comes
    back afterwards, and a smaller one holds.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, name: str, rows: int | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files that every executor can read again, and Spark
    knows their true size, so it broadcasts a table only while it is small.  ``rows``
    limits the batches that go to Python meanwhile.
    """
    path = new_run_folder(df.sparkSession, name)
    with batches_of(df.sparkSession, rows) if rows else nullcontext():
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Texts that a task holds as Python objects at once.
ROWS = 500


def map_texts(df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: T.StructType | str) -> DataFrame:
    """``mapInPandas`` with batches of ``ROWS`` rows, so that long texts take little memory."""
    kinds = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (batch.slice(at, ROWS).to_pandas() for batch in batches for at in range(0, batch.num_rows, ROWS))
        for frame in function(frames):
            yield pa.RecordBatch.from_pandas(frame, arrow, preserve_index=False)

    return df.mapInArrow(run, kinds)
