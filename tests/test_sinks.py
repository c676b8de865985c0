import os

import pytest
from pyspark.sql import functions as F

from eventgate.jobs.common import Tables
from eventgate.plans.backfill import backfill_days, ingest_archive, read_backfill
from eventgate.plans.ingest import ingest
from eventgate.sinks import append_table, read_table, replace_partition
from eventgate.sinks.dedup import append_new_messages

from .cases import CASES, SALE_V1


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.001"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_append_twice_holds_every_row_twice(spark, tables, scratch):
    ing = tables.ingest("sale_complete_v1")
    target = f"{scratch}/t"
    append_table(ing.accepted, target)
    once = _rows(read_table(spark, target, ing.schema))
    assert once == _rows(ing.accepted)
    append_table(ing.accepted, target)
    assert _rows(read_table(spark, target, ing.schema)) == sorted(once + once)
    day = once[0][-1]
    one_day = read_table(spark, target, ing.schema).where(F.col("date") == F.lit(day))
    assert _rows(one_day) == sorted([r for r in once + once if r[-1] == day])


def test_replace_partition_touches_only_that_date(spark, tables, scratch):
    ing = tables.ingest("sale_complete_v1")
    target = f"{scratch}/t"
    append_table(ing.accepted, target)
    append_table(ing.accepted, target)
    before = _rows(read_table(spark, target, ing.schema))
    day = before[0][-1]
    for _ in range(2):
        replace_partition(ing.accepted, target, "date", day)
    after = _rows(read_table(spark, target, ing.schema))
    assert [r for r in after if r[-1] != day] == [r for r in before if r[-1] != day]
    assert [r for r in after if r[-1] == day] == sorted(r for r in _rows(ing.accepted) if r[-1] == day)


def test_strict_mode_fails_and_writes_nothing(spark, scratch):
    df = spark.createDataFrame([(i, v) for i, v, _ in CASES], "message_id bigint, value binary")
    target = f"{scratch}/strict"
    with pytest.raises(Exception, match="strict ingestion"):
        append_table(ingest(df, SALE_V1, on_error="fail").accepted, target)
    assert not os.path.exists(target) or not [f for f in os.listdir(target) if not f.startswith((".", "_"))]
    # Without stopping reasons the strict run equals the lenient one, dropping discards silently.
    quiet = df.where(F.col("message_id").isin(*[i for i, _, r in CASES if r in (None, "bad_version", "type_mismatch")]))
    assert _rows(ingest(quiet, SALE_V1, on_error="fail").accepted) == _rows(ingest(quiet, SALE_V1).accepted)


def test_dedup_appends_each_id_once_across_runs(spark, tables, scratch):
    ing = tables.ingest("sale_complete_v1")
    target = f"{scratch}/d"
    for _ in range(2):
        append_new_messages(spark, ing.accepted, target, ing.schema)
    got = read_table(spark, target, ing.schema)
    assert got.count() == ing.accepted.select("message_id").distinct().count() == got.select("message_id").distinct().count()


def test_backfill_resumes_at_first_uncommitted_day(spark, data_dir, scratch):
    tables = Tables(spark, os.path.join(data_dir, "sf0.01"))
    schema = tables.schema("sale_complete_v1")
    lines = tables.archive_lines()
    target = f"{scratch}/b"
    first = backfill_days(spark, lines, schema, target, stop_after=1)
    rest = backfill_days(spark, lines, schema, target)
    again = backfill_days(spark, lines, schema, target)
    assert len(first) == 1 and rest and not again
    assert sorted(first + rest) == first + rest
    got = _rows(read_backfill(spark, target, schema))
    assert got == _rows(ingest_archive(lines, schema).accepted)


def test_backfill_takes_days_that_arrive_between_runs(spark, data_dir, scratch):
    tables = Tables(spark, os.path.join(data_dir, "sf0.01"))
    schema = tables.schema("sale_complete_v1")
    lines = tables.archive_lines()
    days = sorted(r[0] for r in lines.where("path LIKE '%/sale_complete_v1/%'").select(F.regexp_extract("path", "dt=([0-9-]+)", 1)).distinct().collect())
    early = lines.where(F.regexp_extract("path", "dt=([0-9-]+)", 1) < days[len(days) // 2])
    target = f"{scratch}/late"
    first = backfill_days(spark, early, schema, target)
    rest = backfill_days(spark, lines, schema, target)
    assert first and rest and max(first) < min(rest)
    assert _rows(read_backfill(spark, target, schema)) == _rows(ingest_archive(lines, schema).accepted)


def test_replacing_a_partition_with_nothing_empties_it(spark, scratch):
    rows = spark.createDataFrame([(1, "x"), (2, "y")], "n int, part string")
    target = f"{scratch}/replaced"
    rows.write.partitionBy("part").parquet(target)
    replace_partition(rows.where("n = 1"), target, "part", "y")
    assert _rows(spark.read.parquet(target)) == [(1, "x")]
