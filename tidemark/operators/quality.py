"""Named row-level quality rules: rule sets, per-rule pass/fail reports and in-flight metrics.

A rule set maps a rule name to a SQL predicate. A row passes a rule only when the predicate is TRUE,
so NULL counts as a failure. Rules never drop rows: they are measured, in one pass over the data,
either as an ordinary aggregate (:func:`rule_report`) or alongside a write (:func:`observed`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.config import CdcSpec

# Rules of the bronze CSV table.
BRONZE_CSV_RULES = {"has_id": "id IS NOT NULL", "has_text": "text IS NOT NULL"}
# Rule flagging rows whose values did not fit the schema.
BRONZE_SCHEMA_RULES = {"no_rescued_data": "_rescued_data IS NULL"}
# Rules of customer rows, export and change feed alike.
CUSTOMER_RULES = {
    "has_customer_id": "customer_id IS NOT NULL",
    "has_email": "email IS NOT NULL",
    "valid_email_format": "email LIKE '%@%'",
}
# Rules of change events: a known operation code and a sequence value.
CDC_OPERATION_RULES = {
    "valid_operation": "Op IN ('I', 'U', 'D')",
    "has_sequence": "updated_at IS NOT NULL",
}
# Rules shared by every customer table; the check time is bound when the rules are built.
COMMON_RULES_TEMPLATE = {
    "no_future_dates": "created_at <= {as_of}",
    "has_ingestion_timestamp": "_ingested_at IS NOT NULL",
}


def merge_rule_sets(*groups: Mapping[str, str | Column]) -> dict[str, str | Column]:
    """Merge rule groups in order; a later group wins a name clash."""
    merged: dict[str, str | Column] = {}
    for g in groups:
        merged.update(g)
    return merged


def bronze_csv_rules() -> dict[str, str | Column]:
    return merge_rule_sets(BRONZE_CSV_RULES, BRONZE_SCHEMA_RULES)


def full_load_rules() -> dict[str, str | Column]:
    return merge_rule_sets(CUSTOMER_RULES)


def cdc_rules() -> dict[str, str | Column]:
    return merge_rule_sets(CUSTOMER_RULES, CDC_OPERATION_RULES)


def common_rules(as_of_sql: str = "current_timestamp()") -> dict[str, str | Column]:
    return {k: v.format(as_of=as_of_sql) for k, v in COMMON_RULES_TEMPLATE.items()}


def spec_rules(spec: CdcSpec, upsert_codes: Sequence[str] = ("I", "U")) -> dict[str, Column]:
    """Key, operation and sequence rules derived from a load spec instead of fixed column names."""
    has_key = F.lit(True)
    for k in spec.keys:
        has_key = has_key & F.col(k).isNotNull()
    rules: dict[str, Column] = {"has_key": has_key}
    if spec.operation:
        codes = [*upsert_codes, *([spec.delete_code] if spec.delete_code else [])]
        rules["valid_operation"] = F.col(spec.operation).isin(*codes)
    rules["has_sequence"] = F.col(spec.sequence).isNotNull()
    return rules


def passes(rule: str | Column) -> Column:
    """TRUE when the predicate is TRUE; FALSE when it is FALSE or NULL."""
    pred = F.expr(rule) if isinstance(rule, str) else rule
    return F.coalesce(pred, F.lit(False))


def rule_counts(rules: Mapping[str, str | Column]) -> list[Column]:
    """Aggregates ``<rule>__passed`` for each rule and ``__rows``."""
    aggs = [F.count("*").alias("__rows")]
    aggs += [F.count_if(passes(r)).alias(f"{name}__passed") for name, r in rules.items()]
    return aggs


def unpivot_counts(counts: DataFrame, rules: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Turn one row of ``<rule>__passed`` counts per group into rows ``(rule, passed, failed)``."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(f"{r}__passed").alias("passed")) for r in rules]))
    return (counts.select(*keys, F.col("__rows"), stacked.alias("__r"))
            .select(*keys, F.col("__r.rule").alias("rule"),
                    F.col("__r.passed").cast("long").alias("passed"),
                    (F.col("__rows") - F.col("__r.passed")).cast("long").alias("failed")))


def rule_report(df: DataFrame, rules: Mapping[str, str | Column], keys: Sequence[str] = ()) -> DataFrame:
    """``(rule, passed, failed)`` for every rule, in one aggregate over ``df`` (per group of ``keys``)."""
    counts = df.groupBy(*keys).agg(*rule_counts(rules)) if keys else df.agg(*rule_counts(rules))
    return unpivot_counts(counts, list(rules), keys)


def rule_failures(rules: Mapping[str, str | Column]) -> tuple[Column, Column]:
    """``(fails_any, failures)`` per row: whether it fails a rule, and how many rules it fails."""
    fails = [F.when(passes(r), 0).otherwise(1) for r in rules.values()]
    total = fails[0]
    for f in fails[1:]:
        total = total + f
    return total > 0, total


def observed(df: DataFrame, rules: Mapping[str, str | Column], name: str = "rules") -> tuple[DataFrame, Observation]:
    """Attach rule counting to ``df`` so the counts are gathered by whatever action writes it."""
    obs = Observation(name)
    return df.observe(obs, *rule_counts(rules)), obs


def observation_rows(metrics: Mapping[str, int], rules: Sequence[str]) -> list[tuple[str, int, int]]:
    """``(rule, passed, failed)`` tuples from the metrics of :func:`observed`."""
    rows = int(metrics.get("__rows", 0) or 0)
    return [(r, int(metrics.get(f"{r}__passed", 0) or 0), rows - int(metrics.get(f"{r}__passed", 0) or 0))
            for r in rules]
