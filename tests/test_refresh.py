"""Named tables stored by a full run, and what principals see through filters and masks."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from tests.oracle import duck, spark_rows
from tidemark.plans import customers, governance, jobs, refresh


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_full_run_stores_and_describes_tables(spark, data_dir, scale, tmp_path):
    folder = os.path.join(data_dir, scale)
    run = refresh.FullRefresh(spark, folder, str(tmp_path), refresh.CUSTOMER_DATASETS)
    first = spark_rows(run.run())
    sources = {"bronze_csv": jobs.bronze_csv_ingest, "customer_full_load": jobs.customer_full_load_ingest,
               "customer_cdc": jobs.customer_cdc_landing, "customer_current": customers.customer_current_apply}
    want = Counter()
    for name, job in sources.items():
        df = job(spark, folder)
        rows = df.collect()
        for c in df.schema:
            filled = sum(r[c.name] is not None for r in rows)
            want[name, c.name, c.dataType.simpleString().upper(), ("num", float(len(rows))), ("num", float(filled))] += 1
    assert first == want
    spark.range(1).createOrReplaceTempView("customer_cdc")  # a view of the same name is no obstacle
    assert spark_rows(run.run()) == want
    spark.catalog.dropTempView("customer_cdc")
    assert spark.sql("SELECT count(*) FROM customer_cdc").first()[0] == run.table("customer_cdc").count()
    assert spark.catalog.getTable("customer_current").description.startswith("Live customers")
    rules = {(r.table_name, r.rule): r.passed + r.failed for r in run.rule_report().collect()}
    assert rules["customer_cdc", "has_email"] == run.table("customer_cdc").count() and ("bronze_csv", "has_id") in rules


def test_analyst_sql_over_stored_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    found = {r.company_id: r for r in refresh.sql_over_tables(spark, folder).collect()}
    live = customers.current_customers(spark, folder).select("customer_id", "company_id").collect()
    events = Counter(r.customer_id for r in spark.read.parquet(f"{folder}/customer_cdc.parquet").select("customer_id").collect())
    addresses = Counter(r.customer_id for r in customers.current_addresses(spark, folder).select("customer_id").collect())
    for company in {r.company_id for r in live}:
        own = [r.customer_id for r in live if r.company_id == company]
        r = found[company]
        assert (r.live_customers, r.change_events, r.addresses) == (len(own), sum(events[c] for c in own), sum(addresses[c] for c in own))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_exposure_counts_every_value_a_principal_sees(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    clean = {r.customer_id: r for r in governance.cleansed_customers(spark, folder).collect()}
    silver = {r.customer_id: r for r in governance.silver_customers(spark, folder).collect()}
    con: duckdb.DuckDBPyConnection = duck(folder)
    grants = set(con.execute("SELECT principal, company_id FROM access_grants").fetchall())
    ruled = {c for c, in con.execute("SELECT column_name FROM mask_rules WHERE table_name = 'customer'").fetchall()}
    want = Counter()
    for principal in {p for p, _ in grants}:
        seen = [i for i, r in clean.items() if (principal, r.company_id) in grants]
        for c in governance.SILVER_COLUMNS:
            filled = [i for i in seen if clean[i][c] is not None]
            clear = sum(silver[i][c] == clean[i][c] for i in filled)
            want[principal, c, len(seen), clear, len(filled) - clear, "FAIL" if c in ruled and clear else "PASS"] += 1
    found = Counter(map(tuple, governance.data_exposure_test(spark, folder).collect()))
    assert found == want and sum(r[3] + r[4] for r in want) > 1000
