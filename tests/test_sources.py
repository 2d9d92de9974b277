"""Readers: round trips through files the tests write."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import types as T

from starmart.sources import csv as csv_source
from starmart.sources.json import read_day_slice, read_json_by_name, read_json_by_paths
from starmart.sources.paths import normalise_uri, object_uri, render_template
from starmart.sources.text import read_whole_text


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_skip_leading_lines_in_every_file(spark, tmp_out):
    for i in range(3):
        _write(f"{tmp_out}/in/f{i}.csv",
               f"# comment\n# second comment\na,b\n{i},x{i}\n{i},\"q,{i}\"\n")
    df = csv_source.read_skipping_lines(spark, f"{tmp_out}/in", ["a", "b"], 3)
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted([(str(i), f"x{i}") for i in range(3)] + [(str(i), f"q,{i}") for i in range(3)])


def test_json_by_name_ignores_key_case_and_types_text(spark, tmp_out):
    # Made-up events with camel-case keys and a quoted user id.
    lines = [{"firstName": "Ann", "userId": "39", "length": 1.5},
             {"firstName": "Bo", "userId": ""},
             {"firstname": "Cy"}]
    _write(f"{tmp_out}/j/a.json", "\n".join(json.dumps(x) for x in lines) + "\n")
    schema = T.StructType([T.StructField("firstname", T.StringType()),
                           T.StructField("userid", T.IntegerType()),
                           T.StructField("length", T.DoubleType())])
    rows = read_json_by_name(spark, f"{tmp_out}/j", schema).collect()
    assert sorted((r.firstname, r.userid, r.length) for r in rows) == [
        ("Ann", 39, 1.5), ("Bo", None, None), ("Cy", None, None)]


def test_json_by_paths(spark, tmp_out):
    _write(f"{tmp_out}/p/a.json", json.dumps({"artist": {"name": "X"}, "ts": 5}) + "\n")
    schema = T.StructType([T.StructField("artist", T.StringType()),
                           T.StructField("ts", T.LongType())])
    rows = read_json_by_paths(spark, f"{tmp_out}/p", schema, ["$.artist.name", "$['ts']"]).collect()
    assert [(r.artist, r.ts) for r in rows] == [("X", 5)]


def test_whole_text_keeps_line_ends_and_drops_tabs(spark, tmp_out):
    _write(f"{tmp_out}/t/a.sas", "x\t= 1\r\ny = 2\n")
    rows = read_whole_text(spark, f"{tmp_out}/t").collect()
    assert [(r.file_name, r.content) for r in rows] == [("a.sas", "x= 1\r\ny = 2\n")]


def test_day_slice_reads_only_its_folder(spark, tmp_out):
    for day in ("01", "02"):
        _write(f"{tmp_out}/log_data/2026/03/{day}/part.json", json.dumps({"n": int(day)}) + "\n")
    schema = T.StructType([T.StructField("n", T.LongType())])
    df = read_day_slice(spark, tmp_out, "log_data/{year}/{month}/{day}/", dt.date(2026, 3, 2), schema)
    assert [(r.n, r.log_date) for r in df.collect()] == [(2, dt.date(2026, 3, 2))]
    assert render_template("{year}/{month}/{day}", dt.date(2026, 1, 5)) == "2026/01/05"


def test_uris():
    assert normalise_uri("s3://bucket/key") == "s3a://bucket/key"
    assert object_uri("bucket", "/a/b") == "s3a://bucket/a/b"
    assert object_uri("", "/tmp/x", scheme="file") == "file:///tmp/x"


def test_csv_readers(spark, tmp_out):
    _write(f"{tmp_out}/c/a.csv", "id,v\n1,\" a \"\n2,\n")
    raw = csv_source.read_csv_raw(spark, f"{tmp_out}/c").collect()
    assert [tuple(r) for r in raw] == [("id", "v"), ("1", " a "), ("2", None)]
    inferred = csv_source.read_csv_infer(spark, f"{tmp_out}/c")
    assert dict(inferred.dtypes) == {"id": "int", "v": "string"}


def test_zero_or_one_leading_line_uses_the_csv_reader(spark, tmp_out):
    _write(f"{tmp_out}/h1/a.csv", "a,b\n1,x\n2,\n")
    _write(f"{tmp_out}/h0/a.csv", "1,x\n2,\n")
    one = csv_source.read_skipping_lines(spark, f"{tmp_out}/h1", ["a", "b"], 1).collect()
    zero = csv_source.read_skipping_lines(spark, f"{tmp_out}/h0", ["a", "b"], 0).collect()
    assert sorted(tuple(r) for r in one) == sorted(tuple(r) for r in zero) == [("1", "x"), ("2", None)]


def test_standard_quoting_comes_back_unchanged(spark, tmp_out):
    """Made-up file with doubled quotes, separators inside quotes and edge spaces."""
    path = os.path.join(tmp_out, "quoted.csv")
    rows = [('He said "hi, you" ok', " pad "), ('"', "a,b")]
    with open(path, "w") as file:
        file.write("a,b\n")
        file.writelines(",".join('"' + v.replace('"', '""') + '"' for v in r) + "\n" for r in rows)
    assert [tuple(r) for r in csv_source.read_csv_raw(spark, path).collect()][1:] == rows
    for read in (csv_source.read_csv_header, csv_source.read_csv_infer):
        assert [tuple(r) for r in read(spark, path).collect()] == rows
    assert [tuple(r) for r in csv_source.read_csv_delimited(spark, path, ",").collect()] == rows
    assert [tuple(r) for r in csv_source.read_csv_schema(spark, path, "a string, b string").collect()] == rows
    with open(path) as file:
        text = file.read()
    with open(path, "w") as file:
        file.write("first note\nsecond note\n" + text)
    for skip, want in ((3, rows), (2, [("a", "b"), *rows])):
        assert [tuple(r) for r in csv_source.read_skipping_lines(spark, path, ["a", "b"], skip).collect()] == want


def test_damaged_json_is_reported(spark, tmp_out):
    """A made-up file whose second record is cut off."""
    folder = os.path.join(tmp_out, "2026")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.json"), "w") as file:
        file.write('{"a": "1"}\n{"a": "2", "b')
    schema = T.StructType([T.StructField("a", T.StringType())])
    for frame in (read_json_by_name(spark, folder, schema),
                  read_json_by_paths(spark, folder, schema, ["$.a"]),
                  read_day_slice(spark, tmp_out, "{year}/", dt.date(2026, 1, 1), schema)):
        with pytest.raises(Exception, match="(?i)malformed"):
            frame.collect()
