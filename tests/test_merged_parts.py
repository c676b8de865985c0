"""Merging the files of a streamed table: stops, later batches, skewed days."""

import datetime
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import types as T

from eventgate.sinks import parts

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType()), T.StructField("date", T.DateType())])
DAYS = [datetime.date(2026, 3, d) for d in (1, 2, 3)]


@pytest.fixture()
def table(spark, scratch):
    """A streamed table, and a function that lands rows as one micro-batch each and streams them."""
    path, landed = f"{scratch}/table", []

    def stream(*batches):
        for batch in batches:
            spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
            landed.extend(batch)
        rows = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        parts.start_parts(rows, path, f"{scratch}/checkpoint", "parts").awaitTermination()

    return path, landed, stream


def _rows(spark, path):
    return Counter(map(tuple, parts.read_parts(spark, path, SCHEMA).collect()))


def _files(spark, path):
    return {r["date"]: r["n_files"] for r in parts.date_files(spark, path).collect()}


def test_merging_keeps_every_row_while_the_stream_goes_on(spark, table):
    path, landed, stream = table
    assert not _rows(spark, path)
    parts.merge_parts(spark, path, SCHEMA)
    twice = (1, None, DAYS[0])
    stream([twice, twice, (2, "a", DAYS[1])], [twice, (3, "", DAYS[0])], [(4, "b", DAYS[2])])
    assert _files(spark, path) == dict(zip(DAYS, (2, 1, 1)))
    for _ in range(2):
        parts.merge_parts(spark, path, SCHEMA)
        assert _rows(spark, path) == Counter(landed)
        assert _files(spark, path) == dict.fromkeys(DAYS, 1)
    assert parts.merged_folders(spark, path).count() == 2
    before = parts._whole_parts(spark, path)
    parts.merge_parts(spark, path, SCHEMA)
    assert parts._whole_parts(spark, path) == before
    stream([(5, "late", DAYS[0]), (6, "c", DAYS[1])])
    assert _rows(spark, path) == Counter(landed)
    assert _files(spark, path) == dict(zip(DAYS, (2, 2, 1)))
    parts.merge_parts(spark, path, SCHEMA)
    assert _rows(spark, path) == Counter(landed)
    assert _files(spark, path) == dict.fromkeys(DAYS, 1)


def test_a_merge_that_stops_half_way_changes_nothing(spark, table, monkeypatch):
    path, landed, stream = table
    stream([(1, "a", DAYS[0])], [(2, "b", DAYS[0])])
    write = DataFrameWriter.parquet

    def stop(self, target, *args, **kw):
        # Some files are there already, but not the marker that ends a part.
        self.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        write(self, target, *args, **kw)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(RuntimeError):
            parts.merge_parts(spark, path, SCHEMA)
    assert _rows(spark, path) == Counter(landed) and _files(spark, path) == {DAYS[0]: 2}
    stream([(3, "c", DAYS[0])])
    parts.merge_parts(spark, path, SCHEMA)
    assert _rows(spark, path) == Counter(landed) and _files(spark, path) == {DAYS[0]: 1}


def test_a_large_day_keeps_several_files(spark, table):
    path, landed, stream = table
    stream(*([(n * 500 + i, f"note {i}", DAYS[0]) for i in range(500)] for n in range(12)))
    size = parts.date_files(spark, path).first()["n_bytes"]
    parts.merge_parts(spark, path, SCHEMA, target_bytes=size // 8)
    files = _files(spark, path)
    assert 1 < files[DAYS[0]] <= 9
    parts.merge_parts(spark, path, SCHEMA, target_bytes=size // 8)
    assert _files(spark, path) == files and _rows(spark, path) == Counter(landed)
