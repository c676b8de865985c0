import os

from eventgate.sources import read_jsonl_files


def test_jsonl_files_round_trip(spark, scratch):
    folder = os.path.join(scratch, "archive", "sale_complete_v1", "dt=2026-02-01")
    os.makedirs(folder)
    # Made-up export lines: a CR line ending, a blank line, a comment, a BOM line and no final line feed.
    lines = ['{"a":1}\r', "", "# comment", "﻿{}", '{"b":"x\\ny"}']
    with open(os.path.join(folder, "part-0.jsonl"), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines))
    with open(os.path.join(folder, "part-1.jsonl"), "w", encoding="utf-8", newline="") as f:
        f.write('{"c":2}\n')
    got = sorted((os.path.basename(r["path"]), r["line_no"], r["line"]) for r in read_jsonl_files(spark, os.path.join(scratch, "archive")).collect())
    want = sorted([("part-0.jsonl", i + 1, line) for i, line in enumerate(lines)] + [("part-1.jsonl", 1, '{"c":2}')])
    assert got == want
