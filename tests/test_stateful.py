"""Streams, daily merges and marks give the same tables as one batch pass over the same data."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tidemark.config import CUSTOMER_SPEC, CdcSpec, SourceConfig
from tidemark.operators import quality
from tidemark.operators.cdc import apply_changes
from tidemark.plans import customers, jobs
from tidemark.streaming.runs import ChangeFileLanding, CsvLanding
from tests.oracle import spark_rows


def _stage_change_files(feed, dest):
    feed.repartition("file_name").write.mode("overwrite").partitionBy("file_name").parquet(dest)


def test_landing_keeps_every_row_and_counts_rules(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    feed = customers.customer_feed(spark, tables)
    root = tempfile.mkdtemp(prefix="landing-")
    _stage_change_files(feed, f"{root}/landing")
    job = ChangeFileLanding(spark, SourceConfig(path=f"{root}/landing", max_files_per_trigger=100), f"{root}/job")
    job.run_available()
    job.run_available()  # a second run finds nothing new
    landed = job.table()
    assert landed.count() == feed.count()
    assert set(landed.columns) == (set(feed.columns) - {"file_name"}) | {"_rescued_data", "_ingested_at", "_source_system"}
    assert landed.where(F.col("_source_system") != "aurora_mysql_dms").count() == 0
    got = {(r.rule, r.passed, r.failed) for r in job.rule_report().collect()}
    want = {(r.rule, r.passed, r.failed) for r in quality.rule_report(feed, quality.cdc_rules()).collect()}
    assert got == want


SPEC = CdcSpec(keys=("customer_id",))


def _feed(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, Op string, change_seq string, email string, "
                                       "updated_at timestamp, commit_ts timestamp")


def test_daily_merge_with_late_events_and_reruns(spark):
    d = dt.datetime
    rows = [
        (1, "I", "01", "a@x.io", d(2026, 1, 1, 1), d(2026, 1, 1, 2)),
        (1, "U", "02", None, d(2026, 1, 2, 1), d(2026, 1, 2, 2)),
        (2, "I", "03", "b@x.io", d(2026, 1, 1, 3), d(2026, 1, 1, 4)),
        (2, "D", "04", None, d(2026, 1, 2, 5), d(2026, 1, 2, 6)),
        # arrives on day 3 but happened on day 1: older than the delete, so it changes nothing
        (2, "U", "05", "late@x.io", d(2026, 1, 1, 9), d(2026, 1, 3, 1)),
        # arrives on day 3, older than the day-2 update, and still supplies a missing email
        (3, "U", "06", None, d(2026, 1, 2, 9), d(2026, 1, 2, 10)),
        (3, "U", "07", "c@x.io", d(2026, 1, 1, 9), d(2026, 1, 3, 2)),
    ]
    feed = _feed(spark, rows)
    root = tempfile.mkdtemp(prefix="daily-")
    job = jobs.DailyMerge(spark, root, SPEC)
    payload = ["email", "updated_at"]
    for day in (dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3), dt.date(2026, 1, 2)):
        job.run_day(feed, day, payload)
    expected = apply_changes(feed.drop("commit_ts"), SPEC)
    assert spark_rows(job.current(payload).select(*expected.columns)) == spark_rows(expected)
    assert {r.customer_id: r.email for r in job.current(payload).collect()} == {1: "a@x.io", 3: "c@x.io"}


def test_a_file_that_lands_late_for_a_merged_day(spark):
    d = dt.datetime
    first = _feed(spark, [(1, "I", "01", "a@x.io", d(2026, 1, 1, 1), d(2026, 1, 1, 2)), (2, "I", "02", None, d(2026, 1, 2, 1), d(2026, 1, 2, 2))])
    late = first.unionByName(_feed(spark, [(3, "I", "03", "c@x.io", d(2026, 1, 1, 3), d(2026, 1, 1, 4))]))
    job = jobs.DailyMerge(spark, tempfile.mkdtemp(prefix="daily-"), SPEC)
    for feed, day in ((first, 1), (first, 2), (late, 1)):
        job.run_day(feed, dt.date(2026, 1, day), ["email", "updated_at"])
    assert job.merged_days() == ["2026-01-01", "2026-01-02"]
    assert sorted(r.customer_id for r in job.current(["email", "updated_at"]).collect()) == [1, 2, 3]


def test_full_load_then_only_new_changes(spark):
    d = dt.datetime
    export = spark.createDataFrame([(1, "old@x.io", d(2025, 12, 1)), (9, "keep@x.io", d(2025, 12, 1))],
                                   "customer_id long, email string, updated_at timestamp")
    feed = _feed(spark, [(1, "U", "01", "new@x.io", d(2026, 1, 1), d(2026, 1, 1, 1))])
    root = tempfile.mkdtemp(prefix="bootstrap-")
    job = jobs.FullLoadAndCdc(spark, root, SPEC)
    first = {r.customer_id: r.email for r in job.run(export, feed, ["email", "updated_at"]).collect()}
    assert first == {1: "new@x.io", 9: "keep@x.io"}
    more = feed.unionByName(_feed(spark, [(9, "D", "02", None, d(2026, 1, 2), d(2026, 1, 2, 1))]))
    second = {r.customer_id: r.email for r in job.run(export, more, ["email", "updated_at"]).collect()}
    assert second == {1: "new@x.io"}
    assert job.mark.read() == d(2026, 1, 2, 1)


def test_csv_landing_never_reads_a_path_twice(spark, tmp_root):
    from tests.test_landing_csv import files_df
    root = tempfile.mkdtemp(prefix="csvland-")
    first = files_df(spark, [("a.csv", b"id,text\n1,a\n")])
    later = files_df(spark, [("b.csv", b"id,text\n2,b\n")]).unionByName(
        files_df(spark, [("a.csv", b"id,text\n1,a\n3,c\n")]).withColumn("modified_at", F.lit(dt.datetime(2026, 2, 1))))
    first.write.parquet(f"{root}/landing/arrival=0")
    job = CsvLanding(spark, f"{root}/job")
    job.ensure_schema(first)
    assert job.run_available(jobs.landed_file_stream(spark, f"{root}/landing"))["rows"] == 1
    later.write.parquet(f"{root}/landing/arrival=1")
    report = job.run_available(jobs.landed_file_stream(spark, f"{root}/landing"))
    assert report == {"batches": 1, "files": 1, "rows": 1}
    assert sorted(r.id for r in job.table().collect()) == [1, 2]


def test_history_rerun_rebuilds_touched_keys_only(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    feed = customers.customer_feed(spark, tables)
    cut = feed.agg(F.percentile_approx(F.unix_micros("commit_ts"), 0.8)).first()[0]
    early = feed.where(F.unix_micros("commit_ts") <= cut)
    root = tempfile.mkdtemp(prefix="history-")
    job = jobs.HistoryJob(spark, root, CUSTOMER_SPEC, customers.HISTORY_COLUMNS)
    job.run(early)
    second = job.run(feed)
    full = jobs.HistoryJob(spark, tempfile.mkdtemp(prefix="history-full-"), CUSTOMER_SPEC,
                           customers.HISTORY_COLUMNS).run(feed)
    assert spark_rows(second) == spark_rows(full)


def test_config_driven_rerun_loads_only_new_rows(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="config-")
    first = {r.spec_name: r for r in jobs.config_driven_ingest(spark, tables, work).collect()}
    again = {r.spec_name: r for r in jobs.config_driven_ingest(spark, tables, work).collect()}
    assert "legacy_points" not in first
    assert first["customer_cdc_raw"].rows_out == first["customer_cdc_raw"].rows_in
    assert again["customer_cdc_raw"].rows_out == 0
    assert again["customer_cdc"].rows_out == first["customer_cdc"].rows_out
    assert again["address_cdc"].rows_out == first["address_cdc"].rows_out


def test_a_day_writes_its_own_changes_only(spark):
    d = dt.datetime
    rows = [(i, "I", f"{i:03}", f"{i}@x.io", d(2026, 1, 1), d(2026, 1, 1)) for i in range(200)]
    feed = _feed(spark, rows + [(7, "U", "900", "new@x.io", d(2026, 1, 2), d(2026, 1, 2))])
    job = jobs.DailyMerge(spark, tempfile.mkdtemp(prefix="daily-"), SPEC)
    for day in (1, 2):
        job.run_day(feed, dt.date(2026, 1, day), ["email", "updated_at"])
    assert spark.read.parquet(f"{job.store.root}/units/000001-2026-01-02").count() == 1
    assert {r.customer_id: r.email for r in job.current(["email", "updated_at"]).collect()} == {i: f"{i}@x.io" for i in range(200)} | {7: "new@x.io"}
