from pyspark.sql import functions as F

from eventgate.operators import quality_gate
from eventgate.plans.ingest import ingest

from .cases import CASES, SALE_V1, message


def _frame(spark, rows):
    return spark.createDataFrame([(i, v) for i, v, _ in rows], "message_id bigint, value binary")


def test_every_case_gets_its_reason(spark):
    got = {r["message_id"]: r["reason"] for r in quality_gate(_frame(spark, CASES), SALE_V1).select("message_id", "reason").collect()}
    wrong = {i: (got[i], want) for i, _, want in CASES if got[i] != want}
    assert not wrong


def test_local_zone_moves_the_day(spark):
    # 2021-03-01T00:00:00Z is still 2021-02-28 in New York.
    rows = [(1, message({"event_timestamp": "1614556800.0"}), None)]
    utc = quality_gate(_frame(spark, rows), SALE_V1).select("reason").first()[0]
    ny = quality_gate(_frame(spark, rows), SALE_V1, tz="America/New_York").select("reason").first()[0]
    assert utc is None and ny == "date_mismatch"


def test_accepted_values_are_typed(spark):
    acc = ingest(_frame(spark, CASES[:12]), SALE_V1).accepted
    rows = {r["message_id"]: r for r in acc.collect()}
    assert set(rows) == set(range(1, 13))
    assert rows[3]["user_id"] is None
    assert rows[6]["event_version"] == 1
    assert str(rows[9]["event_timestamp"].date()) == "2021-02-28"
    assert rows[1]["column_1"] == 9.99 and rows[1]["column_3"] is True
    assert acc.schema["event_version"].dataType.simpleString() == "bigint"
    assert acc.schema["date"].dataType.simpleString() == "date"


def test_floor_to_microsecond(spark):
    rows = [(1, message({"event_timestamp": "1614556799.9999996", "date": '"2021-02-28"'}), None),
            (2, message({"event_timestamp": "-0.5", "date": '"1969-12-31"'}), None)]
    acc = ingest(_frame(spark, rows), SALE_V1).accepted.select("message_id", F.unix_micros("event_timestamp").alias("u"))
    got = {r[0]: r[1] for r in acc.collect()}
    assert got == {1: 1614556799999999, 2: -500000}
