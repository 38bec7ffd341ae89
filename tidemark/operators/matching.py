"""Entity resolution: records sharing a normalized key, and transitive groups over several keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components


def match_records(df: DataFrame, id_col: str, key: Column, recency: str) -> DataFrame:
    """One row per key shared by two or more records: members ascending and a survivor.

    The survivor is the record with the greatest ``recency`` (NULL oldest), ties to the smallest id.
    """
    keyed = df.select(F.col(id_col).alias("__id"), key.alias("match_key"), F.col(recency).alias("__r")) \
        .where(F.col("match_key").isNotNull())
    best = F.max(F.struct(F.col("__r").isNotNull(), F.col("__r"), (-F.col("__id")).alias("neg")))
    return (keyed.groupBy("match_key")
            .agg(F.count("*").alias("member_count"), best.alias("__best"),
                 F.array_sort(F.collect_list("__id")).alias("members"))
            .where(F.col("member_count") >= 2)
            .select("match_key", (-F.col("__best.neg")).alias("survivor_id"), "members", "member_count"))


def entity_groups(df: DataFrame, id_col: str, keys: Sequence[Column]) -> DataFrame:
    """Records linked transitively by any shared key, as ``(id, group_id, group_size)`` for groups >= 2."""
    parts = [df.select(F.col(id_col).alias("node"), F.concat(F.lit(f"{i}:"), k).alias("key"))
             for i, k in enumerate(keys)]
    edges = parts[0]
    for p in parts[1:]:
        edges = edges.unionByName(p)
    # Each record is linked with the least one of its key, never with all others that share it.
    edges = edges.where(F.col("node").isNotNull() & F.col("key").isNotNull())
    least = edges.groupBy("key").agg(F.min("node").alias("least"))
    comps = connected_components(edges.join(least, "key").select("node", "least"))
    sized = comps.groupBy("component").agg(F.count("*").alias("group_size")).where("group_size >= 2")
    return (comps.join(sized, "component")
            .select(F.col("node").alias(id_col), F.col("component").alias("group_id"),
                    F.col("group_size").cast("long")))
