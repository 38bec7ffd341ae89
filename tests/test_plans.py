"""Physical plans: the fold shuffles once, rules stay in the JVM, filters and columns reach the scan."""

from __future__ import annotations

import os

from tidemark.config import CUSTOMER_SPEC
from tidemark.functions.email import loose_email, strict_email
from tidemark.operators.cdc import apply_changes
from tidemark.plans import customers


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_state_shuffles_once_without_python(spark, data_dir):
    feed = customers.customer_feed(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(apply_changes(feed, CUSTOMER_SPEC))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max" in plan
    assert "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(updated_at), IsNotNull(customer_id)]" in plan
    assert "commit_ts" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_email_rules_stay_in_the_jvm(spark, data_dir):
    export = spark.read.parquet(os.path.join(data_dir, "sf0.001", "customer_full_load.parquet"))
    plan = plan_text(export.select(loose_email("email"), strict_email("email")))
    assert "EvalPython" not in plan
    assert "*(" in plan  # evaluated inside a whole-stage generated code span
