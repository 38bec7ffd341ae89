"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the least node it can reach.

    ``links`` holds one link per row in its first two columns (any orderable type; direction,
    repeats, NULLs and loops do not matter). Returns ``(node, component)`` for the nodes that have a
    link to another node; nodes without one are their own component and are left out.

    Two steps alternate until nothing changes: every node first hands its larger neighbours, then its
    smaller ones, to the least node in sight. Long chains shrink geometrically, and the number of
    links never grows. Each round costs grouped minimums and joins on the node; a node with very many
    links is reduced before the shuffle in the former and split by adaptive execution in the latter.
    Links are written to the checkpoint folder every round, so plans stay short and a lost executor
    costs no earlier round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    left, right = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = (links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"),
                          (left != right).alias("__other"))
             .where("__other").select("a", "b").distinct().checkpoint())
    mark = _fingerprint(edges)
    while mark[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.join(nearest, "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where(F.col("b") != F.col("m"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        edges = small.checkpoint()
        before, mark = mark, _fingerprint(edges)
        if before == mark:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    """Count and order-free hash of the links, equal for equal sets."""
    row = edges.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first()
    return row[0], row[1]
