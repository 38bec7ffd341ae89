"""Hard negatives for contrastive training: what scores close to an anchor's positives but has another label."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import scratch_dir

SCALE = 256
LARGEST = 1 << 18  # keeps sums of 8,192 components, numbered within a block, in 64 bits
ANCHOR_ROWS = 2048
ROWS = 8192
TOGETHER = 64  # anchors whose sums share a processor's cache


def packed_planes(vectors: np.ndarray) -> np.ndarray:
    """Bits of the components of integer vectors: ``planes x rows x bytes``, eight components a byte.

    The last plane holds the sign (two's complement).
    """
    width = int(np.abs(vectors).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits(vectors >> k & 1 != 0, axis=1, bitorder="little") for k in range(width)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of each subset of every eight components: ``groups x 256 x anchors``."""
    wide = np.pad(anchors, [(0, 0), (0, -anchors.shape[1] % 8)]).T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(wide), 256, len(anchors)), dtype=anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + wide[:, bit, None]
    return sums


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact inner products of ``anchors`` with the rows of ``planes``, as ``rows x anchors``.

    A byte of a row's plane picks the sum of the anchor's components whose bit it holds. From the
    highest plane down, what has been added up is doubled before the next plane's sums join it.
    """
    # Half of the largest sum that can arise on the way decides how wide the numbers must be.
    reach = int(np.abs(anchors).sum(axis=1, dtype=np.int64).max(initial=0)) << len(planes)
    sums = subset_sums(anchors.astype(np.int32 if reach < 1 << 31 else np.int64))
    total = np.zeros((planes.shape[1], len(anchors)), dtype=sums.dtype)
    for k in range(len(planes) - 1, -1, -1):
        total += total
        for group, table in enumerate(sums):
            part = table[planes[k, :, group]]
            if k == len(planes) - 1:
                total -= part
            else:
                total += part
    return total


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of a block, short ones filled up with zeros, and the length of each."""
    lists = table["vector"].combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out, lengths


def _scored(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Scores of a block's rows with its anchors, some at a time, whether labels agree, and whether lengths do."""
    (left, left_size), (right, right_size) = _vectors(anchors), _vectors(rows)
    wide = max(left.shape[1], right.shape[1])
    left, right = (np.pad(v, [(0, 0), (0, wide - v.shape[1])]) for v in (left, right))
    labels = np.unique(np.concatenate([t["label"].to_numpy() for t in (anchors, rows)]), return_inverse=True)[1]
    own, other = labels[:len(left)], labels[len(left):]
    planes = packed_planes(right)
    for a in range(0, len(left), TOGETHER):
        part = slice(a, a + TOGETHER)
        yield (part, scores(left[part], planes).T, own[part, None] == other, left_size[part, None] == right_size)


def _ranked(score: np.ndarray, usable: np.ndarray) -> np.ndarray:
    """Each anchor's rows in one ascending order: unusable ones, then by score, equal ones from last to first."""
    n = score.shape[1]
    key = score.astype(np.int64) * n + np.arange(n - 1, -1, -1)
    return np.sort(np.where(usable, key, np.iinfo(np.int64).min), axis=1)


def _best_positives(limit: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, names, n = rows["vec_id"].to_numpy(), anchors["vec_id"].to_numpy(), rows.num_rows
        found = []
        for part, score, same, comparable in _scored(anchors, rows):
            key = _ranked(score, same & comparable & (names[part, None] != ids))[:, :-limit - 1:-1]
            anchor, _ = np.nonzero(key > np.iinfo(np.int64).min)
            key = key[key > np.iinfo(np.int64).min]
            found.append((names[part][anchor], ids[n - 1 - key % n], key // n))
        columns = [np.concatenate([f[k] for f in found]) for k in range(3)]
        return pa.table(columns, names=["anchor_id", "positive_id", "positive_score"])

    return run


def _best_negatives(limit: int, low: int, high: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, names, n = rows["vec_id"].to_numpy(), anchors["vec_id"].to_numpy(), rows.num_rows
        positives = anchors["positives"].to_pylist()
        found: list[tuple[np.ndarray, ...]] = []
        for part, score, same, comparable in _scored(anchors, rows):
            for a, key in enumerate(_ranked(score, ~same & comparable), part.start):
                for p in positives[a]:
                    least, most = -(-low * p["positive_score"] // 100), high * p["positive_score"] // 100
                    first, last = np.searchsorted(key, [least * n, (most + 1) * n])
                    best = key[max(first, last - limit):last]
                    if len(best):
                        found.append((np.full(len(best), names[a]), np.full(len(best), p["positive_id"]), ids[n - 1 - best % n],
                                      np.full(len(best), p["positive_score"]), best // n))
        columns = [np.concatenate([np.empty(0, dtype=np.int64), *(f[k] for f in found)]) for k in range(5)]
        return pa.table(columns, names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return run


def _whole_numbers(vectors: DataFrame, anchors: Column, scale: int) -> DataFrame:
    """Rows that take part, once each, with their components as integers."""
    number = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
    return (rows.select("vec_id", F.coalesce(anchors, F.lit(False)).alias("anchor"), F.struct("label", number.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.max("anchor").alias("anchor"), F.min("row").alias("row"))
            .select("vec_id", "anchor", "row.label", "row.vector"))


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
         scale: int = SCALE) -> DataFrame:
    """Find each anchor's nearest rows of its own label, and for each of these the hardest rows of other labels.

    Takes ``vec_id``, ``label`` and ``embedding``; other columns are ignored. ``anchors`` is the
    condition that makes a row an anchor. Components are compared as ``floor(scale * x)``, so scores are
    exact integers; higher scores come first, equal ones by the smaller id. An anchor's positives are
    its ``positives`` best rows of the same label. The negatives of a positive are the best ``negatives``
    rows of other labels that score ``low`` to ``high`` percent of it. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, label or vector take no part, nor do vectors with a NULL or non-finite
    component, or one of 2^18 or more after scaling. Rows that share an id count as one, with the smallest
    label and vector. Vectors of different length are not compared. An anchor without a row of its label,
    and a positive without a fitting negative, return nothing.

    Anchors and rows are dealt into blocks of bounded size by a hash of their ids, whatever their labels,
    and each pair of blocks is one task's work. Each keeps its best rows only.
    """
    spark = vectors.sparkSession
    path = f"{scratch_dir(spark, 'negatives')}/rows"
    _whole_numbers(vectors, anchors, scale).write.parquet(path)
    rows = spark.read.parquet(path)
    n, marked = rows.agg(F.count("*"), F.count_if("anchor")).first()
    row_blocks, anchor_blocks = max(1, math.ceil(n / ROWS)), max(1, math.ceil(marked / ANCHOR_ROWS))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    others = spark.read.parquet(path).drop("anchor")  # read anew, so that Spark tells both sides apart
    right = dealt(others, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy("anchor_block", "row_block")

    def compared(left: DataFrame, function, schema: str) -> DataFrame:
        left = dealt(left, "anchor_block", anchor_blocks, "row_block", row_blocks)
        return left.groupBy("anchor_block", "row_block").cogroup(right).applyInArrow(_both(function, schema), schema)

    chosen = rows.where("anchor").drop("anchor")
    near = compared(chosen, _best_positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives) \
        .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    chosen = chosen.join(near.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    hard = compared(chosen, _best_negatives(negatives, low, high),
                    "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _both(function, schema: str):
    """Skip pairs of blocks of which one is empty."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows and right.num_rows:
            return function(left, right)
        return pa.table([pa.array([], pa.int64()) for _ in names], names=names)

    return run
