"""Drawing the documents that look most like a target distribution, by hashed n-gram importance weights."""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import by_text_bytes, map_texts
from tidemark.llm.byte_words import CRC_TABLE, cut_words
from tidemark.session import scratch_dir

BUCKETS = 10_000
LONGEST_RUN = 3
SIDE_BY_SIDE = 64


@cache
def _appended_zeros(power: int) -> np.ndarray:
    """What ``2 ** power`` further zero bytes make of a CRC-32, by each of its four bytes.

    The effect of each bit is independent of the others, so a table per byte holds sums of bits.
    """
    tables = np.zeros((4, 256), dtype=np.uint32)
    for bit in range(32):
        effect = np.array([1 << bit], dtype=np.uint32)
        if power:
            effect = _append(_append(effect, power - 1), power - 1)
        else:
            effect = CRC_TABLE[effect & 255] ^ effect >> 8
        with_bit = np.flatnonzero(np.arange(256) & 1 << bit % 8)
        tables[bit // 8, with_bit] ^= effect[0]
    return tables


def _append(sums: np.ndarray, power: int) -> np.ndarray:
    t = _appended_zeros(power)
    return t[0][sums & 255] ^ t[1][sums >> 8 & 255] ^ t[2][sums >> 16 & 255] ^ t[3][sums >> 24]


def joined_checksums(left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings in a row from that of each; ``lengths`` are the right ones' bytes."""
    out = left.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        longer = np.flatnonzero(lengths >> power & 1)
        out[longer] = _append(out[longer], power)
    return out ^ right


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every run of one to three words, the text it belongs to, and the number of words of each text.

    A run's bucket is the CRC-32 of its words, joined by one space, modulo ``buckets``.
    """
    words = cut_words(texts)
    owner = np.repeat(np.arange(len(texts)), words.counts)
    one = words.checksums()
    size = words.lengths()
    space = np.full(len(one), zlib.crc32(b" "), dtype=np.uint32)
    spaced = joined_checksums(one, space, np.ones(len(one), dtype=np.int64))
    sums, lengths = one[words.at], size[words.at]
    found, owners = [sums], [owner]
    for run in range(2, LONGEST_RUN + 1):
        first = words.runs(run)
        # The sums of the runs one word shorter, which begin a place later; they end before the text does.
        place = np.searchsorted(words.runs(run - 1), first + 1)
        sums, lengths = joined_checksums(spaced[words.at[first]], sums[place], lengths[place]), lengths[place]
        lengths = lengths + size[words.at[first]] + 1
        found.append(sums)
        owners.append(owner[first])
    return (np.concatenate(found) % np.uint32(buckets)).astype(np.int64), np.concatenate(owners), words.counts


def bucket_totals(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows of ``text`` fall into each bucket."""

    def run(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for piece in by_text_bytes(batches, 0):
            total += np.bincount(feature_buckets(piece.column(0), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])
        pa.default_memory_pool().release_unused()

    rows = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, dtype=np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which a feature of each bucket speaks for the target: the smoothed log ratio of its shares."""
    n, raw, target = len(raw), raw.astype(float), target.astype(float)
    return np.floor(1000 * np.log((target + 1) * (raw.sum() + n) / ((raw + 1) * (target.sum() + n)))).astype(np.int64)


def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of flags, set where not 0, as 64-bit words."""
    packed = np.packbits(flags, axis=-1)
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


class GainPlanes:
    """Gains of all buckets, bit by bit: a plane holds one bit of each gain, the last one the sign."""

    def __init__(self, gains: np.ndarray):
        width = int(np.abs(gains).max(initial=0)).bit_length() + 1
        self.buckets = len(gains)
        self.planes = _bits(gains >> np.arange(width)[:, None] & 1 != 0)
        self.worth = [1 << j for j in range(width - 1)] + [-(1 << width - 1)]

    def weights(self, found: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """Exact sum of the gains of each text's features.

        The bucket counts of a text become planes, too. A bit of a count and a bit of a gain add their
        product for every bucket that has both, so that a sum is made up of counts of common bits.
        """
        out = np.zeros(texts, dtype=np.int64)
        order = np.argsort(owner, kind="stable")
        found, owner = found[order], owner[order]
        cuts = np.searchsorted(owner, np.arange(0, texts + SIDE_BY_SIDE, SIDE_BY_SIDE))
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            start = k * SIDE_BY_SIDE
            rows = min(SIDE_BY_SIDE, texts - start)
            counts = np.bincount((owner[a:b] - start) * self.buckets + found[a:b], minlength=rows * self.buckets)
            most = int(counts.max(initial=0))
            counts = counts.reshape(rows, self.buckets).astype(np.min_scalar_type(most))
            for i in range(most.bit_length()):
                plane = _bits(counts & counts.dtype.type(1 << i) != 0)
                for gain, worth in zip(self.planes, self.worth):
                    out[start:start + rows] += np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64) * (worth << i)
        return out


def importance(docs: DataFrame, targets: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Weigh every document by how much likelier its n-grams are in ``targets`` than in ``docs``.

    Takes ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``targets``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_features`` and ``weight``. NULL texts
    and those without a word have no features and weight 0. Texts are read twice, once for the totals of
    all buckets; these and the gains have a fixed size and are all that the driver sees.
    """
    gains = GainPlanes(bucket_gains(bucket_totals(docs, buckets), bucket_totals(targets, buckets)))
    rows = docs.select("doc_id", "text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, owner, words = feature_buckets(batch.column(1), buckets)
        return pa.record_batch([batch.column(0), pa.array(words), pa.array(np.bincount(owner, minlength=len(words))),
                                pa.array(gains.weights(found, owner, len(words)))],
                               names=["doc_id", "n_words", "n_features", "weight"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_texts(rows, "text", run, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, targets: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, the likelier the greater their weight.

    Adds ``score`` and ``rank`` to the columns of ``importance``. The score is the weight plus Gumbel
    noise hashed from ``doc_id``, so that taking the highest scores draws without replacement and
    reruns agree; equal scores go by the smaller id. ``rank`` counts the drawn documents from 1 and is
    NULL for the others. Rows that repeat are drawn one by one. A NULL id is hashed as an empty one and
    comes last among equal scores.

    Only ids and numbers are sorted, in ranges over all tasks; each range counts on from those before it.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "resample")
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8),
                    16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296.0))).cast("long")
    importance(docs, targets, buckets).withColumn("score", F.col("weight") + noise).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    order = [(F.col("n_words") >= least_words).desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    scored.repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted")
    placed = spark.read.parquet(f"{folder}/sorted").withColumn("range", F.shiftright("at", 33))
    sizes = placed.groupBy("range").agg(F.count("*").alias("n"), F.count_if(F.col("n_words") >= least_words).alias("able"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                          F.floor(F.sum("able").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    rank = F.col("at").bitwiseAND((1 << 33) - 1) + F.col("start") + 1
    return placed.join(F.broadcast(starts), "range") \
        .select("doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))
