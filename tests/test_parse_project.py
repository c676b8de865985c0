from pyspark.sql import functions as F

from eventgate.operators import cast_to_schema, decode_messages, parse_messages, project_fields
from eventgate.operators.project import member_literals
from eventgate.schema import Schema

PING = Schema.of("ping_v1", [("event_timestamp", "TIMESTAMP"), ("event_name", "STRING"),
                             ("event_version", "INTEGER"), ("date", "DATE")])


def frame(spark, payloads):
    return spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "message_id bigint, value binary")


def test_decode_keeps_text_exactly(spark):
    payloads = [b"\xef\xbb\xbf{}", b"", "café".encode(), "café".encode(), b"\xc0\xaf", b"\xed\xa0\x80", b"a\nb"]
    got = [r["text"] for r in decode_messages(frame(spark, payloads)).orderBy("message_id").collect()]
    assert got == ["﻿{}", "", "café", "café", None, None, "a\nb"]


def test_parse_outcomes_and_keys(spark):
    payloads = [b'{"b":1,"a":2,"b":3}', b"[1]", b'"s"', b"1 2", b"{} ", b" \t\r\n{}\n", b"{}x", b"\xff",
                b'{"\xc3\xa9":1,"e":2,"E":3}', b"123456789012345678901234567890123456789012345",
                b'{"a":"\\ud800"}', b"{,}", b"//c\n{}"]
    rows = parse_messages(frame(spark, payloads)).orderBy("message_id").select("outcome", "keys").collect()
    assert [r["outcome"] for r in rows] == [
        "object", "not_an_object", "not_an_object", "malformed_json", "object", "object", "malformed_json",
        "invalid_utf8", "object", "not_an_object", "object", "malformed_json", "malformed_json",
    ]
    assert rows[0]["keys"] == ["a", "b"]
    assert rows[8]["keys"] == ["E", "e", "é"]
    assert rows[1]["keys"] is None


def test_member_literals_are_exact():
    text = '{ "a" : "x\\u00e9\\/" , "n":1.50e+2,"o":{ "k" : [1, 2] },"z":null, "a":-0 }'
    assert member_literals(text) == {"a": "-0", "n": "1.50e+2", "o": '{ "k" : [1, 2] }', "z": "null"}
    assert member_literals('{"s":"q\\"}"}') == {"s": '"q\\"}"'}


def test_project_fields_text_and_missing(spark):
    payloads = [b'{"event_timestamp":1.0, "event_name":"p\\u00e9","date":"2021-01-01","EVENT_VERSION":1}',
                b'[1]']
    out = project_fields(frame(spark, payloads), PING).collect()
    assert len(out) == 1
    r = out[0]
    assert r["event_timestamp"] == "1.0" and r["event_name"] == '"p\\u00e9"'
    assert r["event_version"] is None and r["missing"] == ["event_version"]


def test_cast_records_mismatches_in_order(spark):
    payloads = [b'{"event_timestamp":"2021-03-01 12:00:00.1234567-03:00","event_name":5,"event_version":1.0,"date":"2021-03-01"}',
                b'{"event_timestamp":1e400,"event_name":null,"event_version":true,"date":"2021-3-1"}']
    rows = cast_to_schema(frame(spark, payloads), PING).orderBy("message_id").select(
        F.unix_micros("event_timestamp").alias("ts"), "event_name", "event_version", "date", "mismatch").collect()
    assert rows[0]["ts"] == 1614610800123456 and rows[0]["mismatch"] == ["event_name", "event_version"]
    assert rows[1]["event_version"] == 1 and rows[1]["mismatch"] == ["event_timestamp", "date"]
