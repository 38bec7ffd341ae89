"""Replicated tables against a plain fold in Python; stored keyed rows across updates."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.plans.replication import TableReplication, source_tables_replicate


def text(value):
    return value if isinstance(value, str) else json.dumps(value)


def folded(changes, tables):
    """Current rows, and the number of skipped changes by reason."""
    events, skipped = {}, Counter()
    for c in changes:
        t = tables.get(c.source_table)
        try:
            record = json.loads(c.record)
        except ValueError:
            record = None
        if t is None or not t.enabled:
            skipped["table not listed" if t is None else "table disabled"] += 1
        elif not isinstance(record, dict):
            skipped["not a JSON object"] += 1
        elif any(record.get(k) is None for k in t.key_columns):
            skipped["key missing"] += 1
        elif type(record.get(t.sequence_column)) is not int:
            skipped["sequence is no whole number"] += 1
        else:
            key = c.source_table, tuple(text(record[k]) for k in t.key_columns)
            delete = record.get(t.operation_column) == t.delete_code
            record.pop(t.operation_column, None)
            events.setdefault(key, []).append((record[t.sequence_column], delete, c.change_seq, json.dumps(record)))
    rows = {}
    for key, changes_of_row in events.items():
        row = None
        for _, delete, _, record in sorted(changes_of_row):
            row = None if delete else {**(row or {}), **{k: v for k, v in json.loads(record).items() if v is not None}}
        if row is not None:
            rows[key] = row
    return rows, skipped


def as_dict(df):
    rows = df.collect()
    found = {(r.source_table, tuple(r.row_key)): json.loads(r.current_row) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_current_rows_equal_a_plain_fold(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    changes, tables = (spark.read.parquet(f"{folder}/{name}.parquet").collect() for name in ("source_changes", "source_tables"))
    want, _ = folded(changes, {t.source_table: t for t in tables})
    assert as_dict(source_tables_replicate(spark, folder)) == want and len(want) > 500


def test_runs_in_any_order_with_repeats(spark, data_dir):
    changes = spark.read.parquet(os.path.join(data_dir, "odd", "source_changes.parquet"))
    tables = spark.read.parquet(os.path.join(data_dir, "odd", "source_tables.parquet"))
    want, skipped = folded(changes.collect(), {t.source_table: t for t in tables.collect()})
    job = TableReplication(spark, tempfile.mkdtemp(prefix="replication-"))
    part = F.pmod(F.xxhash64("change_seq"), F.lit(3))
    for k in (2, 0, 1):
        job.run(changes.where(part == k), tables)
    assert _summed(job) == skipped
    assert as_dict(job.current()) == want
    assert as_dict(job.run(changes.where(part == 0), tables)) == want
    assert as_dict(job.run(changes.limit(0), tables)) == want


def _summed(job):
    out = Counter()
    for version in job.state.versions():
        for r in job.skipped(version).collect():
            out[r.reason] += r.changes
    return out


# Records made up for the test: names that need quoting, and text after the object.
def test_odd_records(spark):
    tables = spark.createDataFrame([("s.a", ["k.1", "ß"], "seq", "op", "D", True)], "source_table string, key_columns array<string>, "
                                   "sequence_column string, operation_column string, delete_code string, enabled boolean")
    records = ['{"k.1":1,"ß":"x","seq":5,"a\\"b":1,"n":null}', '{"k.1":1,"ß":"x","seq":6,"new":{"deep":[1,"é"]},"a\\"b":null}',
               '{"k.1":2,"ß":"x","seq":1}{"k.1":3,"ß":"x","seq":1}', '{"k.1":4,"ß":"x","seq":"7"}', "[1]", None]
    changes = spark.createDataFrame([("s.a", f"{i}", r) for i, r in enumerate(records)], "source_table string, change_seq string, record string")
    job = TableReplication(spark, tempfile.mkdtemp(prefix="replication-"))
    assert as_dict(job.run(changes, tables)) == {("s.a", ("1", "x")): {"k.1": 1, "ß": "x", "seq": 6, 'a"b': 1, "new": {"deep": [1, "é"]}}}
    assert _summed(job) == {"not a JSON object": 3, "sequence is no whole number": 1}
