"""Reports over the bronze CSV table agree with a brute-force reading of the same files."""

from __future__ import annotations

import csv
import io
import json
import os
import re
from collections import Counter, defaultdict

import pytest

from tidemark.plans import landing

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def _decode(content: bytes) -> str:
    if content.startswith(b"\xef\xbb\xbf"):
        content = content[3:]
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return content.decode("cp932", errors="replace")


def _int(v):
    if v is None:
        return None
    t = v.strip(" ")
    if not INT.match(t):
        return None
    n = int(t)
    return n if -2**31 <= n < 2**31 else None


def _files(spark, tables):
    rows = spark.read.parquet(os.path.join(tables, "csv_landing_files.parquet")).collect()
    first = {}
    for r in rows:
        if r.file_path not in first or r.modified_at < first[r.file_path].modified_at:
            first[r.file_path] = r
    return rows, first


def _records(file_row):
    text = _decode(bytes(file_row.content))
    rows = list(csv.reader(io.StringIO(text, newline="")))
    return [(row if row else [""]) for row in rows]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_header_drift(spark, scale):
    _, first = _files(spark, scale)
    expected = defaultdict(lambda: [0, 0, None])
    for r in first.values():
        recs = _records(r)
        if not recs:
            continue
        header = ",".join(recs[0]) if '"' not in _decode(bytes(r.content)).split("\n")[0] else None
        header = _decode(bytes(r.content)).split("\n")[0].rstrip("\r") if header is None else header
        e = expected[header]
        e[0] += 1
        e[1] += len(recs) - 1
        e[2] = r.modified_at if e[2] is None else min(e[2], r.modified_at)
    got = {r.header: [r.files, r.records, r.first_seen] for r in landing.csv_header_drift(spark, scale).collect()}
    assert got == {k: v for k, v in expected.items()}


def test_schema_inference(spark, scale):
    _, first = _files(spark, scale)
    order, values = [], defaultdict(list)
    for r in sorted(first.values(), key=lambda r: (r.modified_at, r.file_path)):
        recs = _records(r)
        if not recs:
            continue
        names = [h.lower() for h in recs[0]]
        for n in names:
            if n not in order:
                order.append(n)
        for rec in recs[1:]:
            if len(rec) == len(names):
                for n, v in zip(names, rec):
                    if v.strip(" ") != "":
                        values[n].append(v.strip(" "))
    def kind(vs):
        if not vs:
            return "STRING"
        if all(INT.match(v) and -2**31 <= int(v) < 2**31 for v in vs):
            return "INT"
        if all(INT.match(v) and -2**63 <= int(v) < 2**63 for v in vs):
            return "BIGINT"
        if all(DEC.match(v) for v in vs):
            return "DOUBLE"
        return "STRING"
    expected = {(n, kind(values[n]), i + 1) for i, n in enumerate(order)}
    assert {tuple(r) for r in landing.csv_schema_inference(spark, scale).collect()} == expected


def _bronze(first):
    out = []
    for r in first.values():
        recs = _records(r)
        if not recs:
            continue
        header = recs[0]
        low = [h.lower() for h in header]
        for no, rec in enumerate(recs[1:], start=1):
            raw_id = rec[low.index("id")] if "id" in low and low.index("id") < len(rec) else None
            text = rec[low.index("text")] if "text" in low and low.index("text") < len(rec) else None
            rescued = {h: v for h, v, l in zip(header, rec, low) if l not in ("id", "text")}
            if raw_id not in (None, "") and _int(raw_id) is None:
                rescued["id"] = raw_id
            if len(rec) != len(header):
                rescued["_corrupt_record"] = True
            out.append(dict(file=r.file_path, no=no, id=_int(raw_id), raw_id=raw_id, text=text or None,
                            rescued=rescued or None))
    return out


def test_rule_report_duplicates_castable_and_rescued_fields(spark, scale):
    _, first = _files(spark, scale)
    recs = _bronze(first)
    n = len(recs)
    has_id = sum(r["id"] is not None for r in recs)
    has_text = sum(r["text"] is not None for r in recs)
    clean = sum(r["rescued"] is None for r in recs)
    assert {tuple(r) for r in landing.csv_rule_report(spark, scale).collect()} == {
        ("has_id", has_id, n - has_id), ("has_text", has_text, n - has_text), ("no_rescued_data", clean, n - clean)}

    by_id = defaultdict(list)
    for r in recs:
        if r["id"] is not None:
            by_id[r["id"]].append(r["file"])
    expected = {(i, len(fs), len(set(fs)), min(fs)) for i, fs in by_id.items() if len(fs) > 1}
    assert {tuple(r) for r in landing.csv_duplicate_ids(spark, scale).collect()} == expected

    per_file = defaultdict(lambda: [0, 0])
    for r in recs:
        per_file[r["file"]][0] += 1
        per_file[r["file"]][1] += _int(r["raw_id"] or None) is None
    assert {(r.file_path, r.records, r.uncastable, r.passed) for r in landing.check_castable_ids(spark, scale).collect()} \
        == {(f, a, b, b == 0) for f, (a, b) in per_file.items()}

    fields = defaultdict(lambda: [0, set()])
    for r in recs:
        for k in (r["rescued"] or {}):
            fields[k][0] += 1
            fields[k][1].add(r["file"])
    assert {tuple(r) for r in landing.rescued_field_frequency(spark, scale).collect()} == \
        {(k, a, len(b)) for k, (a, b) in fields.items()}

    rows = {(r._source_file, r.record_no): (r.id, r.text, set(json.loads(r._rescued_data)))
            for r in landing.rescued_rows(spark, scale).collect()}
    assert rows == {(r["file"], r["no"]): (r["id"], r["text"], set(r["rescued"])) for r in recs if r["rescued"]}


def test_silver_latest_and_rewritten_versions(spark, scale):
    rows, first = _files(spark, scale)
    latest = {}
    later = Counter()
    for f in rows:
        recs = _records(f)
        if not recs:
            continue
        low = [h.lower() for h in recs[0]]
        if f.modified_at > first[f.file_path].modified_at:
            later[(f.file_path, f.modified_at)] += len(recs) - 1
        for no, rec in enumerate(recs[1:], start=1):
            rid = _int(rec[low.index("id")]) if "id" in low and low.index("id") < len(rec) else None
            if rid is None:
                continue
            text = (rec[low.index("text")] if "text" in low and low.index("text") < len(rec) else None) or None
            key = (f.modified_at, f.file_path, no)
            if rid not in latest or key > latest[rid][0]:
                latest[rid] = (key, text)
    got = {r.id: (r._source_modified_at, r._source_file, r.text) for r in landing.csv_silver_latest(spark, scale).collect()}
    assert got == {i: (k[0], k[1], t) for i, (k, t) in latest.items()}
    loaded = Counter((r._source_file, r._source_modified_at) for r in landing.modified_file_ingest(spark, scale).collect())
    assert loaded == +later


def test_rewritten_versions_at_the_scale_that_has_them(spark, data_dir):
    # Only the largest scale lands files that are later rewritten at the same path.
    test_silver_latest_and_rewritten_versions(spark, os.path.join(data_dir, "sf0.1"))
    rows, first = _files(spark, os.path.join(data_dir, "sf0.1"))
    assert len(rows) > len(first)
