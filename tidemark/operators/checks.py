"""Table-level checks: required columns, key integrity, castable values, and a PASS/FAIL suite.

Every check reports its violation count instead of stopping at the first failure, and all the
counts of one table come from one aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import is_castable_int


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required names absent from ``df`` (exact, case-sensitive); extra columns and types ignored."""
    return [c for c in required if c not in df.columns]


def key_integrity(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows, null_keys, distinct_keys, unique, non_empty, passed``; a NULL key counts as one value."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    agg = df.agg(F.count("*").alias("rows"), F.count_if(null_key).alias("null_keys"),
                 F.count_distinct(F.struct(*keys)).alias("distinct_keys"))
    unique = F.col("rows") == F.col("distinct_keys")
    return agg.select("rows", "null_keys", "distinct_keys", unique.alias("unique"),
                      (F.col("rows") > 0).alias("non_empty"),
                      ((F.col("null_keys") == 0) & unique & (F.col("rows") > 0)).alias("passed"))


def suite(df: DataFrame, required: Sequence[str], key: str, raw_key: Column | None = None) -> DataFrame:
    """Five checks as ``(check_name, status, violations)``: required columns, NULL keys, unique keys,
    non-empty and castable keys (``raw_key`` is the key's text; NULL counts as not castable)."""
    raw = F.col(key) if raw_key is None else raw_key
    missing = len(missing_columns(df, required))
    agg = df.agg(F.count("*").alias("rows"), F.count_if(F.col(key).isNull()).alias("null_keys"),
                 F.count_distinct(F.struct(key)).alias("distinct_keys"),
                 F.count_if(~is_castable_int(raw)).alias("castable"))

    def check(name: str, violations: Column) -> Column:
        return F.struct(F.lit(name).alias("check_name"), violations.cast("long").alias("violations"))

    checks = F.array(
        check("required_columns", F.lit(missing)),
        check("null_keys", F.col("null_keys")),
        check("unique_keys", F.col("rows") - F.col("distinct_keys")),
        check("non_empty", F.when(F.col("rows") == 0, 1).otherwise(0)),
        check("castable_ids", F.col("castable")))
    return (agg.select(F.inline(checks))
            .select("check_name", F.when(F.col("violations") == 0, "PASS").otherwise("FAIL").alias("status"),
                    "violations"))


def suite_passed(report: DataFrame) -> bool:
    """True only when no check of a suite report failed."""
    return report.where(F.col("status") != "PASS").limit(1).count() == 0
