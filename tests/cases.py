"""Edge-case messages for schema sale_complete_v1 and the verdict each must get.

Each case changes one base message.  Cases are raw bytes, since a JSON serializer
would rewrite the number spellings under test.
"""

from eventgate.schema import Schema

SALE_V1 = Schema.of("sale_complete_v1", [
    ("event_timestamp", "TIMESTAMP"), ("event_name", "STRING"), ("event_version", "INTEGER"),
    ("user_id", "STRING"), ("transaction_id", "STRING"), ("column_1", "FLOAT"),
    ("column_2", "TIMESTAMP"), ("column_3", "BOOLEAN"), ("date", "DATE"),
])

REGISTRATION_V1 = Schema.of("registration_v1", [
    ("event_timestamp", "TIMESTAMP"), ("event_name", "STRING"), ("event_version", "INTEGER"),
    ("first_name", "STRING"), ("last_name", "STRING"), ("integer_1", "INTEGER"),
    ("string_2", "STRING"), ("timestamp_3", "TIMESTAMP"), ("date", "DATE"),
])

MEMBERS = [
    ("event_timestamp", "1614600000.5"), ("event_name", '"sale_complete"'), ("event_version", "1"),
    ("user_id", '"u1"'), ("transaction_id", '"t1"'), ("column_1", "9.99"),
    ("column_2", "1614600000.5"), ("column_3", "true"), ("date", '"2021-03-01"'),
]


def message(changes=None, drop=(), first=None, extra=None) -> bytes:
    changes = dict(changes or {})
    parts = []
    if first:
        parts.append(first)
    for k, v in MEMBERS:
        if k in drop:
            continue
        parts.append(f'"{k}":{changes.pop(k, v)}')
    for k, v in (extra or {}).items():
        parts.append(f'"{k}":{v}')
    return ("{" + ",".join(parts) + "}").encode()


BASE = message()

# (case number, payload, expected reason or None for accepted)
CASES = [
    (1, BASE, None),
    (2, message(extra={"extra": "1"}), None),
    (3, message({"user_id": "null"}), None),
    (4, message({"event_name": '""'}), None),
    (5, message({"event_name": '"other"', "event_version": "7"}), None),
    (6, message({"event_version": "true"}), None),
    (7, message({"event_timestamp": "1614600000.0"}), None),
    (8, message({"event_timestamp": "1.6146e9"}), None),
    (9, message({"event_timestamp": "1614556799.9999996", "date": '"2021-02-28"'}), None),
    (10, message({"event_timestamp": "-0.5", "date": '"1969-12-31"'}), None),
    (11, message({"column_2": '"2021-03-01T12:00:00Z"'}), None),
    (12, message(first='"event_version":0'), None),
    (13, BASE + b"\xff", "invalid_utf8"),
    (14, b"", "malformed_json"),
    (15, BASE[:-1], "malformed_json"),
    (16, BASE + b"x", "malformed_json"),
    (17, BASE + b",0]", "malformed_json"),
    (18, BASE.replace(b'"', b"'"), "malformed_json"),
    (19, b"\xef\xbb\xbf" + BASE, "malformed_json"),
    (20, b"[" + BASE + b"]", "not_an_object"),
    (21, b"null", "not_an_object"),
    (22, message(drop=("user_id",)), "missing_field"),
    (23, message(drop=("user_id",), extra={"USER_ID": '"u1"'}), "missing_field"),
    (24, message({"event_version": "0"}, drop=("user_id",)), "missing_field"),
    (25, message({"event_timestamp": "1614600000"}), "timestamp_not_float"),
    (26, message({"event_timestamp": '"1614600000.5"'}), "timestamp_not_float"),
    (27, message({"event_timestamp": "null"}), "timestamp_not_float"),
    (28, message({"event_timestamp": "1614600000", "event_name": "7"}), "timestamp_not_float"),
    (29, message({"event_name": "7"}), "name_not_string"),
    (30, message({"event_name": "null"}), "name_not_string"),
    (31, message({"event_version": "0"}), "bad_version"),
    (32, message({"event_version": "-1"}), "bad_version"),
    (33, message({"event_version": "1.0"}), "bad_version"),
    (34, message({"event_version": '"1"'}), "bad_version"),
    (35, message({"event_version": "false"}), "bad_version"),
    (36, message({"event_version": "null"}), "bad_version"),
    (37, message({"event_version": "0", "date": '"junk"'}), "bad_version"),
    (38, message({"date": '"2021-3-1"'}), "bad_date"),
    (39, message({"date": '"20210301"'}), "bad_date"),
    (40, message({"date": '"2021-02-30"'}), "bad_date"),
    (41, message({"date": '"2021-03-01T00:00:00"'}), "bad_date"),
    (42, message({"date": '"0000-01-01"'}), "bad_date"),
    (43, message({"date": "null"}), "bad_date"),
    (44, message({"event_timestamp": "1614600000500.0"}), "timestamp_out_of_range"),
    (45, message({"event_timestamp": "1e400"}), "timestamp_out_of_range"),
    (46, message({"date": '"2021-03-02"'}), "date_mismatch"),
    (47, message({"event_timestamp": "1614556799.9999996"}), "date_mismatch"),
    (48, message({"column_1": '"n/a"'}), "type_mismatch"),
    (49, message({"column_3": "2"}), "type_mismatch"),
    (50, message({"user_id": "123"}), "type_mismatch"),
    (51, message({"column_1": "NaN"}), "malformed_json"),
    # An integer version beyond 64 bits passes the version rule but cannot be stored.
    (52, message({"event_version": "99999999999999999999"}), "type_mismatch"),
    # A number's spelling counts where it stands, not in nested or earlier members of that name.
    (53, message({"event_timestamp": "1614600000.0"}, extra={"context": '{"event_timestamp": 1614600000}'}), None),
    (54, message({"event_timestamp": "1614600000.0"}, first='"event_timestamp": 1614600000'), None),
    (55, message({"event_version": "1.0"}, extra={"context": '{"event_version": 1}'}), "bad_version"),
    (56, message({"event_version": "1.0"}, first='"event_version":1'), "bad_version"),
    # Instants are never rounded up over midnight.
    (57, message({"event_timestamp": "1614556799.9999999999999999999", "date": '"2021-02-28"'}), None),
    (58, message({"column_2": '"2021-03-01T12:00:00Z\\n"'}), "type_mismatch"),
    (59, message({"event_timestamp": "1.61455679999999999999e9", "date": '"2021-02-28"'}), None),
    (60, message({"event_timestamp": "1.6145567999999999999999999999999999999999e9", "date": '"2021-02-28"'}), None),
    (61, message({"event_timestamp": "16145567999999999999999999999999999999999999999999e-40", "date": '"2021-02-28"'}), None),
    (62, message({"event_timestamp": "-1e-30", "date": '"1969-12-31"'}), None),
    (63, message({"event_timestamp": "1e-99999999999", "date": '"1970-01-01"'}), None),
    (64, message({"event_timestamp": "1.6145568e+9"}), None),
    # Numbers of any length are valid JSON.
    (65, message({}, extra={"many": "7" * 1200, "fine": "0." + "3" * 2000, "text": '"' + "5" * 2000 + '"'}), None),
    (66, message({"event_version": "1" * 1200}), "type_mismatch"),
    (67, message({"event_timestamp": "1614556799." + "9" * 1500, "date": '"2021-02-28"'}), None),
]
