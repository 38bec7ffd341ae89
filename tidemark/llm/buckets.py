"""Comparing rows that share a hash bucket, however large the bucket is."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import whole_groups

BLOCK_ROWS = 1024


def bucket_blocks(rows: DataFrame, bucket: list[str], member: str, fetch: Callable[[DataFrame], DataFrame] | None = None,
                  block_rows: int = BLOCK_ROWS, *, fold: int = 1) -> DataFrame:
    """Deal the rows of each bucket into blocks such that any two of its rows share one.

    A bucket of at most ``block_rows`` rows is one block. A larger one is dealt into parts by the hash
    of ``member``, and each pair of parts makes a block of its own, so that no task holds the whole
    bucket and no pair is left out. Adds ``part`` (0 in small buckets), ``low`` and ``high`` (the
    block's parts) and returns the rows grouped and sorted by block. Buckets of a single row have
    nothing to compare and are left out. ``fetch`` adds large columns to the rows, whose other columns
    it keeps; it is called once buckets are counted, so that these columns are shuffled only once.
    Each row of a large bucket is copied once per part. A caller that does not go through all pairs of a
    block can take parts of ``fold`` times as many rows, and has fewer copies.
    """
    sizes = rows.groupBy(*bucket).agg(F.count("*").alias("__n")).where("__n > 1")
    counted = rows.join(sizes.select(*bucket, F.ceil(F.col("__n") / (block_rows * fold)).cast("int").alias("parts")), bucket)
    dealt = ((counted if fetch is None else fetch(counted))
             .withColumn("part", F.pmod(F.xxhash64(member), F.col("parts")).cast("int"))
             .withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("low", F.least("part", "__other")).withColumn("high", F.greatest("part", "__other"))
             .drop("parts", "__other"))
    keys = [*bucket, "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys)


def block_pairs(table: pa.Table, starts: np.ndarray, check: Callable[[np.ndarray, np.ndarray], np.ndarray]
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs within each block for which ``check`` holds, each pair of a bucket once.

    Pairs are formed at growing distance between two rows, for all blocks of the table at once.
    """
    n = table.num_rows
    ends = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))
    part, same = table["part"].to_numpy(), table["low"].to_numpy() == table["high"].to_numpy()
    left, step = np.arange(n), 1
    while True:
        left = left[left + step < ends[left]]
        if not left.size:
            return
        right = left + step
        wanted = same[left] | (part[left] != part[right])
        i, j = left[wanted], right[wanted]
        hit = check(i, j)
        if hit.any():
            yield i[hit], j[hit]
        step += 1


def spanning_links(n: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Reduce linked pairs of ``n`` rows to at most one link per row that joins the same rows."""
    i, j = (np.concatenate([p[k] for p in pairs]) for k in (0, 1))
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(n))
    return moved, label[moved]


def blocks(batches: Iterator[pa.RecordBatch], bucket: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole blocks from the rows of ``bucket_blocks``."""
    return whole_groups(batches, [*bucket, "low", "high"])
