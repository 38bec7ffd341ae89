"""Row filters by company grants, column masking by policy, and per-recipient extracts.

These transform data for readers; they do not stop anyone from reading the underlying files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tidemark.functions.masking import mask
from tidemark.sources.sinks import list_dirs


def readable_rows(df: DataFrame, grants: DataFrame, key: str = "company_id",
                  principal: str = "principal") -> DataFrame:
    """Rows of ``df`` paired with each principal granted their ``key``; NULL keys match no one."""
    g = grants.where(F.col(key).isNotNull()).select(principal, key).dropDuplicates()
    return df.where(F.col(key).isNotNull()).join(g, key)


def mask_policy(rules: DataFrame, table: str) -> list[tuple[str, str, int | None]]:
    """``(column, method, keep_chars)`` of one table's masking rules.

    The policy is a small configuration table; its rows are read on the driver to build expressions.
    """
    rows = (rules.where(F.col("table_name") == table)
            .select("column_name", "method", "keep_chars").distinct().collect())
    return sorted((r.column_name, r.method, r.keep_chars) for r in rows)


def mask_columns(df: DataFrame, policy: Iterable[tuple[str, str, int | None]]) -> DataFrame:
    """Apply a masking policy column by column; columns without a rule pass unchanged."""
    policy = list(policy)
    return df.select(*[_masked(f, policy).alias(f.name) for f in df.schema.fields])


def _masked(field: StructField, policy: list[tuple[str, str, int | None]]) -> Column:
    """A column under the last of its rules; unchanged without one."""
    rules = [(method, keep) for column, method, keep in policy if column == field.name]
    return mask(F.col(field.name), *rules[-1], field.dataType) if rules else F.col(field.name)


def exposure(df: DataFrame, grants: DataFrame, policy: Iterable[tuple[str, str, int | None]], key: str = "company_id",
             principal: str = "principal") -> DataFrame:
    """Count what each principal sees of each column of ``df`` through row filter and masks.

    Returns ``principal``, ``column_name``, ``rows`` (rows it may read), ``clear`` (values that masking
    leaves as they are), ``masked`` (values it changes) and ``result``: ``FAIL`` where a column has a
    masking rule and shows values in clear. Principals without a readable row are listed, too.

    Rows are counted once per ``key`` and column. Principals then add up the counts of the keys granted to
    them, so no row is paired with the many principals that may read it.
    """
    policy = list(policy)
    masked = {f.name: _masked(f, policy) for f in df.schema.fields}
    ruled = {column for column, _, _ in policy}
    counts = []
    for name, value in masked.items():
        kept = F.col(name).isNotNull() & (F.lit(True) if name not in ruled else value.cast("string").eqNullSafe(F.col(name).cast("string")))
        counts += [F.count_if(kept).alias(f"clear_{name}"), F.count_if(F.col(name).isNotNull() & ~kept).alias(f"masked_{name}")]
    by_key = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key")).agg(F.count("*").alias("__rows"), *counts)
    totals = grants.select(principal, F.col(key).alias("__key")).distinct().join(by_key, "__key", "left") \
        .groupBy(principal).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in by_key.columns[1:]])
    columns = F.explode(F.array(*[F.struct(
        F.lit(name).alias("column_name"), F.col("__rows").alias("rows"), F.col(f"clear_{name}").alias("clear"),
        F.col(f"masked_{name}").alias("masked"),
        F.when(F.lit(name in ruled) & (F.col(f"clear_{name}") > 0), "FAIL").otherwise("PASS").alias("result")) for name in masked]))
    return totals.select(F.col(principal).alias("principal"), columns.alias("c")).select("principal", "c.*")


def write_extracts(extract: DataFrame, path: str, by: str = "recipient", spread: str = "customer_id") -> str:
    """Write an extract partitioned by recipient as a new version, and return that version's folder.

    A version holds all recipients there are; one whose grants were revoked is not in it. Readers take
    the newest version, which counts once its write has finished.

    Rows are spread over tasks by recipient and ``spread`` together, so a recipient granted most of
    the customers is written by many tasks rather than one.
    """
    versions = list_dirs(extract.sparkSession, path)
    target = f"{path}/v={int(versions[-1].split('=')[1]) + 1 if versions else 0:06d}"
    extract.repartition(by, spread).write.mode("overwrite").partitionBy(by).parquet(target)
    return target
