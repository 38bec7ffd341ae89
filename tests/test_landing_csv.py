"""Bronze CSV landing: header binding, rescued data and RFC 4180 splitting."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os

import pytest
from pyspark.sql import types as T

from tidemark.sources.csv_records import split_records
from tidemark.sources.landing import bound_records, bronze_csv
from tidemark.sources.csv_records import csv_records

FILE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("modified_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()), T.StructField("content", T.BinaryType()),
])


def files_df(spark, files):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(p, t0 + dt.timedelta(minutes=i), len(b), bytearray(b)) for i, (p, b) in enumerate(files)]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def test_drifting_files(spark):
    # Made-up landed files: two headers, broken lines and a value that is not an integer.
    files = [
        ("a.csv", 'id,text\n1,a\n,b\n3,\n4,d,extra\n5\nx,f\n007,"g,h"\n'.encode()),
        ("b.csv", "text,id,lang\r\nz,9,en\r\n".encode()),
    ]
    def canon(v):
        return None if v is None else json.dumps(json.loads(v) if isinstance(v, str) else v, sort_keys=True)

    got = {(r.id, r.text, canon(r._rescued_data)) for r in bronze_csv(files_df(spark, files)).collect()}
    assert got == {(i, t, canon(x)) for i, t, x in [
        (1, "a", None), (None, "b", None), (3, None, None),
        (4, "d", {"_corrupt_record": "4,d,extra"}), (5, None, {"_corrupt_record": "5"}),
        (None, "f", {"id": "x"}), (7, "g,h", None), (9, "z", {"lang": "en"}),
    ]}


def test_only_first_version_of_a_path(spark):
    files = [("a.csv", b"id,text\n1,a\n"), ("a.csv", b"id,text\n1,a\n2,b\n")]
    assert bronze_csv(files_df(spark, files)).count() == 1


def test_bom_cp932_and_upper_case_header(spark):
    sjis = "ID,Text\r\n1,日本語\r\n".encode("cp932")
    bom = b"\xef\xbb\xbfid,text\n2,x"
    got = {(r.id, r.text) for r in bronze_csv(files_df(spark, [("s.csv", sjis), ("u.csv", bom)])).collect()}
    assert got == {(1, "日本語"), (2, "x")}


@pytest.mark.parametrize("text,expected", [
    ("", []),
    ("a,b\n", [("a,b", ["a", "b"])]),
    ("a,b\r\nc,d", [("a,b", ["a", "b"]), ("c,d", ["c", "d"])]),
    ('"x\ny",z\n', [('"x\ny",z', ["x\ny", "z"])]),
    ('"a""b",\n', [('"a""b",', ['a"b', ""])]),
    ("a\n\nb\n", [("a", ["a"]), ("", [""]), ("b", ["b"])]),
])
def test_split_records(text, expected):
    assert split_records(text) == expected


def _brute_force(content: bytes):
    """Records of one file with Python's csv module, as the landing contract describes them."""
    if content.startswith(b"\xef\xbb\xbf"):
        content = content[3:]
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        text = content.decode("cp932", errors="replace")
    rows = list(csv.reader(io.StringIO(text, newline="")))
    if not rows:
        return []
    header = [h.lower() for h in rows[0]]
    out = []
    for no, fields in enumerate(rows[1:], start=1):
        if not fields:
            fields = [""]
        rec = dict(zip(header, fields))
        rid = rec.get("id")
        rescued = {k: v for k, v in zip(rows[0], fields) if k.lower() not in ("id", "text")}
        value = None
        if rid is not None and rid.strip().lstrip("+-").isdigit() and rid.strip()[:1] in "+-0123456789" \
                and rid.strip().isascii():
            n = int(rid.strip())
            value = n if -2**31 <= n < 2**31 else None
        if rid not in (None, "") and value is None:
            rescued["id"] = rid
        if len(fields) != len(rows[0]):
            rescued["_corrupt_record"] = None
        text_value = rec.get("text") or None
        out.append((no, value, text_value, tuple(sorted(rescued))))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_real_files_match_brute_force(spark, data_dir, scale):
    files = spark.read.parquet(os.path.join(data_dir, scale, "csv_landing_files.parquet"))
    got = {(r._source_file, r.record_no, r.id, r.text,
            tuple(sorted(json.loads(r._rescued_data))) if r._rescued_data else ())
           for r in bound_records(csv_records(files)).collect()}
    expected = set()
    for r in files.collect():
        for no, value, text, keys in _brute_force(bytes(r.content)):
            expected.add((r.file_path, no, value, text, keys))
    # Versions of one path share record numbers; compare per (path, record) over all versions.
    assert got == expected
