"""Second runs: nothing is lost, repeated or left behind. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from tests.test_landing_csv import files_df
from tests.test_stateful import SPEC, _feed
from tidemark.config import SourceConfig
from tidemark.functions.columns import parse_int
from tidemark.operators.privacy import write_extracts
from tidemark.plans import customers, jobs, refresh
from tidemark.sources.landing import bronze_csv
from tidemark.streaming.runs import ChangeFileLanding

D = dt.datetime


def test_events_that_land_late_with_an_old_commit_time(spark):
    feed = _feed(spark, [(1, "I", "01", "a@x.io", D(2026, 1, 1), D(2026, 1, 3)), (2, "I", "02", "b@x.io", D(2026, 1, 1), D(2026, 1, 3))])
    late = _feed(spark, [(1, "U", "03", "new@x.io", D(2026, 1, 2), D(2026, 1, 3)), (3, "I", "04", "c@x.io", D(2026, 1, 1), D(2026, 1, 2))])
    job = jobs.FullLoadAndCdc(spark, tempfile.mkdtemp(prefix="late-"), SPEC)
    history = jobs.HistoryJob(spark, tempfile.mkdtemp(prefix="late-history-"), SPEC, ["email"])
    payload = ["email", "updated_at"]
    job.run(None, feed, payload)
    history.run(feed)
    both = feed.unionByName(late)
    for _ in range(2):
        assert {r.customer_id: r.email for r in job.run(None, both, payload).collect()} == {1: "new@x.io", 2: "b@x.io", 3: "c@x.io"}
    open_ = {r.customer_id: r.email for r in history.run(both).where("is_current").collect()}
    assert open_ == {1: "new@x.io", 2: "b@x.io", 3: "c@x.io"}


def test_revoked_recipient_has_no_extract(spark):
    path = tempfile.mkdtemp(prefix="extract-")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "recipient string, customer_id long")
    write_extracts(rows, path)
    newest = spark.read.parquet(write_extracts(rows.where("recipient = 'a'"), path))
    assert [r.recipient for r in newest.collect()] == ["a"]


def test_any_csv_header_lands_with_every_value(spark):
    content = b"id,text,note,note,text,_corrupt_record\n1,a,x,y,b,c\n2,a,x,y,b,c,d\n"
    one, two = sorted(bronze_csv(files_df(spark, [("a.csv", content)])).collect(), key=lambda r: r.id)
    assert (one.text, sorted(json.loads(one._rescued_data).values())) == ("a", ["b", "c", "x", "y"])
    assert sorted(json.loads(two._rescued_data).values()) == ["2,a,x,y,b,c,d", "b", "c", "x", "y"]


def test_a_line_break_is_no_part_of_an_integer(spark):
    df = spark.createDataFrame([("12\n",), ("12",)], "t string")
    assert [r[0] for r in df.select(parse_int(df.t)).collect()] == [None, 12]


def test_target_table_after_analyst_sql(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    before = customers.customer_current_apply(spark, tables).count()
    refresh.sql_over_tables(spark, tables).count()
    assert customers.customer_current_apply(spark, tables).count() == before


def test_a_change_ten_days_late_counts_in_its_hour(spark):
    folder = tempfile.mkdtemp(prefix="bursts-")
    hour = D(2026, 1, 1, 5)
    old = [(1, "I", "01", None, hour, hour), (1, "U", "02", None, hour, hour)]
    batches = [old, [(2, "I", "03", None, D(2026, 1, 11), D(2026, 1, 11))], [(1, "U", "02", None, hour, hour), (1, "U", "04", None, hour, D(2026, 1, 11))]]
    for rows in batches:
        _feed(spark, rows).coalesce(1).write.mode("append").parquet(folder)
    found = jobs.change_burst_customers(spark, "", feed_path=folder, max_files=1).collect()
    assert [(r.customer_id, r.window_start, r.events) for r in found] == [(1, hour, 3)]


def test_new_columns_of_later_change_files_are_rescued(spark):
    source, root = tempfile.mkdtemp(prefix="changes-"), tempfile.mkdtemp(prefix="landed-")
    feed = _feed(spark, [(1, "I", "01", "a@x.io", D(2026, 1, 1), D(2026, 1, 1))])
    job = ChangeFileLanding(spark, SourceConfig(path=source, format="parquet"), root)
    feed.write.mode("append").parquet(source)
    job.run_available()
    for value in ("gold", None):
        feed.withColumn("customer_id", F.lit(2).cast("long")).withColumn("tier", F.lit(value).cast("string")).coalesce(1).write.mode("append").parquet(source)
    job.run_available()
    landed = sorted((r.customer_id, r._rescued_data or "") for r in job.table().collect())
    assert landed == [(1, ""), (2, ""), (2, '{"tier":"gold"}')]
    assert "tier" not in job.table().columns
