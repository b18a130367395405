"""Raw file sources: line numbering across splits, bad-line policies, CSV ids."""

import json
import os

import pytest

from cratedig.sources.files import read_csv, read_jsonl, read_line_files


def _write(folder, name, lines, newline="\n"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(newline.join(lines) + newline)
    return path


def _records(n, bad_every=7, blank_every=11):
    out = []
    for i in range(n):
        if i % blank_every == 5:
            out.append("   ")
        elif i % bad_every == 3:
            out.append('{"track_id": "t%d", "cut' % i)
        else:
            out.append(json.dumps({"track_id": f"t{i}", "name": f"faixa {i} çã"}, ensure_ascii=False))
    return out


def test_line_numbers_survive_split_files(spark, scratch):
    lines = _records(400)
    _write(scratch, "a/part_1.jsonl", lines)
    _write(scratch, "a/b/part_2.jsonl", lines[:50], newline="\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_line_files(spark, scratch, glob="*.jsonl", recursive=True, keep_blank=True).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r["file"]), []).append((r["line_no"], r["line"]))
    assert sorted(by_file["part_1.jsonl"]) == [(i + 1, t) for i, t in enumerate(lines)]
    assert sorted(by_file["part_2.jsonl"]) == [(i + 1, t) for i, t in enumerate(lines[:50])]


def test_blank_lines_are_skipped_but_counted(spark, scratch):
    _write(scratch, "x.jsonl", ['{"a": 1}', "", "  \t", '{"a": 2}'])
    got = [(r["line_no"], r["line"]) for r in read_line_files(spark, scratch).orderBy("line_no").collect()]
    assert got == [(1, '{"a": 1}'), (4, '{"a": 2}')]


def test_bad_line_policies(spark, scratch):
    # made-up records for the test, one of them cut off
    _write(scratch, "s.jsonl", ['{"a": 1}', '{"a": ', "[1, 2]", '{"a": 3} trailing'])
    kept = read_jsonl(spark, scratch).orderBy("line_no").collect()
    assert [(r["line_no"], r["status"]) for r in kept] == [(1, "ok"), (2, "bad"), (3, "bad"), (4, "bad")]
    dropped = read_jsonl(spark, scratch, on_bad="drop").collect()
    assert [r["line_no"] for r in dropped] == [1]
    with pytest.raises(ValueError):
        read_jsonl(spark, scratch, on_bad="fail")


def test_csv_ids_stay_text(spark, scratch):
    os.makedirs(os.path.join(scratch, "csv"))
    _write(scratch, "csv/part-0.csv", ["track_id,name", "0012,\"a, b\"", "7,c"])
    open(os.path.join(scratch, "csv", "part-1.csv"), "w").close()
    rows = sorted(tuple(r) for r in read_csv(spark, os.path.join(scratch, "csv")).collect())
    assert rows == [("0012", "a, b"), ("7", "c")]
