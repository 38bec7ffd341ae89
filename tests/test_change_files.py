"""Change files that drift: every value lands in its column or is rescued. Records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.config import SourceConfig
from tidemark.functions.records import record_fields
from tidemark.plans.jobs import SUBSCRIPTION_SCHEMA, subscription_landing
from tidemark.sources.change_files import json_rows
from tidemark.streaming.runs import ChangeFileLanding

UTC = dt.timezone.utc


def plain_row(line):
    """Columns and rescued fields of one JSON line of the subscription feed."""
    try:
        record = json.loads(line, parse_float=decimal.Decimal)
        assert isinstance(record, dict)
    except (ValueError, AssertionError):
        return (None,) * 7, {"_corrupt_record": line}
    values, rescued = {}, {k: v for k, v in record.items() if v is not None}

    def take(name, fit):
        value = fit(rescued[name]) if name in rescued else None
        if value is not None:
            values[name] = value
            del rescued[name]

    def time(v):
        if isinstance(v, str) and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z", v):
            try:
                return dt.datetime.fromisoformat(v).astimezone(UTC).replace(tzinfo=None)
            except ValueError:
                return None

    def money(v):
        if type(v) in (int, decimal.Decimal) and abs(v) < 10 ** 10 and round(v, 2) == v:
            return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))

    for name in ("Op", "change_seq", "plan"):
        take(name, lambda v: v if isinstance(v, str) else None)
    for name in ("subscription_id", "customer_id"):
        take(name, lambda v: v if type(v) is int and -2 ** 63 <= v < 2 ** 63 else None)
    take("monthly_fee", money)
    take("updated_at", time)
    names = ["Op", "change_seq", "subscription_id", "customer_id", "plan", "monthly_fee", "updated_at"]
    return tuple(values.get(n) for n in names), rescued


ODD_LINES = [
    '{"Op":5,"customer_id":5.0,"subscription_id":"5","monthly_fee":1e3,"updated_at":"2026-02-30T00:00:00Z","PLAN":1,"x":{"y":[1.5,"é"]}}',
    '{"customer_id":9223372036854775808,"monthly_fee":1.005,"updated_at":"2026-02-03T00:00:00+09:00"}',
    '{"customer_id":-7,"monthly_fee":-12345678901.5,"updated_at":"2026-02-03T04:05:06.123456Z","plan":""}',
    '{"Op":"U"}{"Op":"D"}', "[1]", "null", "{}", "  \t", "", '{"Op": "U", "pl',
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001", None])
def test_json_lines_against_a_plain_reader(spark, data_dir, scale):
    lines = spark.createDataFrame([(x,) for x in ODD_LINES], "value string")
    if scale:
        files = spark.read.parquet(os.path.join(data_dir, scale, "subscription_change_files.parquet"))
        lines = files.select(F.explode(F.split(F.col("content").cast("string"), "\n")).alias("value"))
    rows = json_rows(lines, T.StructType.fromDDL(SUBSCRIPTION_SCHEMA)).collect()
    want = [plain_row(r.value) for r in lines.collect() if r.value.strip()]

    def plain(values, rescued):
        same_numbers = json.loads(json.dumps(rescued, default=float), parse_int=float)
        return repr(values), json.dumps(same_numbers, sort_keys=True)

    found = [plain(tuple(r)[:7], json.loads(r._rescued_data) if r._rescued_data else {}) for r in rows]
    assert sorted(found) == sorted(plain(*w) for w in want)
    assert all(r._rescued_data != "{}" for r in rows)


def land(spark, fmt, waves, **config):
    """Land each wave of ``(folder, rows)`` by a run of its own."""
    source, root = tempfile.mkdtemp(prefix="changes-"), tempfile.mkdtemp(prefix="landed-")
    job = ChangeFileLanding(spark, SourceConfig(path=source, format=fmt, **config), root, rules={"has_id": "id IS NOT NULL"})
    for folder, df in waves:
        df.coalesce(1).write.mode("append").options(header=True).format(fmt).save(f"{source}/{folder}")
        job.run_available()
    return job


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
def test_changed_types_new_columns_and_folders(spark, fmt):
    first = spark.createDataFrame([(1, "a")], "id long, name string")
    later = spark.createDataFrame([("N/A", "b", 7), ("3", "c", None)], "id string, name string, extra int")
    schema = T.StructType.fromDDL("id long, name string, region string")
    job = land(spark, fmt, [("region=eu", first), ("region=us", later), ("region=us", first)], schema=schema)
    rows = sorted(((r.region, r.name, r.id, json.loads(r._rescued_data or "{}")) for r in job.table().collect()), key=str)
    # JSON tells text from numbers, and CSV has an empty field where a row has no value.
    third = {"json": (None, {"id": "3"}), "csv": (3, {"extra": ""}), "parquet": (3, {})}[fmt]
    extra = "7" if fmt == "csv" else 7
    assert rows == [("eu", "a", 1, {}), ("us", "a", 1, {}), ("us", "b", None, {"id": "N/A", "extra": extra}), ("us", "c", *third)]


def test_cleared_schema_takes_new_fields_in(spark):
    source, root = tempfile.mkdtemp(prefix="subscriptions-"), tempfile.mkdtemp(prefix="landed-")
    job = subscription_landing(spark, source, root)

    def arrive(*records):
        spark.createDataFrame([(json.dumps(r),) for r in records], "value string").coalesce(1).write.mode("append").text(source)
        job.run_available()

    arrive({"Op": "I", "customer_id": 1})
    arrive({"Op": "U", "customer_id": 2, "currency": "EUR", "discount": {"code": "D1", "percent": 5}, "Plan": "x", "odd": 1})
    assert json.loads(job.table().where("customer_id = 2").first()._rescued_data)["currency"] == "EUR"
    job.schema_store.reset()
    arrive({"Op": "U", "customer_id": 3, "currency": "USD", "discount": {"code": "D2", "percent": 9}, "Plan": "y", "odd": "two"})
    row = job.table().where("customer_id = 3").first()
    assert (row.currency, row.discount.asDict()) == ("USD", {"code": "D2", "percent": 9})
    assert row.odd == "two" and json.loads(row._rescued_data) == {"Plan": "y"}
    assert job.table().count() == 3 and {r.rule: r.passed for r in job.rule_report().collect()}["valid_operation"] == 3


def test_a_line_is_parsed_once(spark):
    assert str(record_fields("value")).count("parse_json") == 1


def test_many_folders_are_listed_in_few_tasks(spark):
    source = tempfile.mkdtemp(prefix="changes-")
    spark.range(100).selectExpr("id AS file", "'{}' AS value").coalesce(1).write.mode("append").partitionBy("file").text(source)
    ChangeFileLanding(spark, SourceConfig(path=source, format="json"), tempfile.mkdtemp(prefix="landed-"))
    context = spark.sparkContext
    context.setJobGroup("listing", "listing")
    try:
        assert len(spark.read.text(source).inputFiles()) == 100
        tracker = context.statusTracker()
        stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
        assert stages and max(s.numTasks for s in stages) <= 64
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
