"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_texts
from tidemark.llm.buckets import block_pairs, blocks, bucket_blocks, spanning_links
from tidemark.operators.components import connected_components
from tidemark.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text: bit set if it is set in over half of its shingles' hashes.

    Letters A to Z are lower-cased, words are split at ASCII white space, and every run of
    ``shingle_words`` words counts as often as it occurs. A shorter text is one shingle; a text
    without a word, or NULL, gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[last:].tolist())], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[k:k + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed 64-bit number."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
        return pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], names=["doc_id", "fingerprint"])

    rows = docs.select("doc_id", "text")
    return map_texts(rows, "text", run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def bit_masks(max_bits: int) -> list[int]:
    """Masks of which at least one hides every difference of up to ``max_bits`` bits.

    The 64 bits are cut into ``max_bits + 2`` blocks. Differing bits touch at most ``max_bits`` of
    them, so two blocks agree: each pair of blocks gives a mask of about ``128 / (max_bits + 2)`` bits.
    """
    count = max_bits + 2
    edges = [64 * k // count for k in range(count + 1)]
    parts = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(parts, 2)]


def _signed(value: int) -> Column:
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("long")


def fingerprint_links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints within ``max_bits`` bits of each other.

    Fingerprints that agree in two blocks of bits meet in a bucket and are compared there. Within a
    block of rows only a spanning set of links comes out, so a crowd of near copies adds rows in
    proportion to its size, not to its pairs.
    """
    keys = F.array(*[F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("bits"))
                     for k, m in enumerate(bit_masks(max_bits))])
    rows = values.select("fingerprint").distinct().withColumn("__k", F.explode(keys)) \
        .select("__k.mask", "__k.bits", "fingerprint")
    bucket = ["mask", "bits"]

    def run(batches):
        for table, starts in blocks(batches, bucket):
            own = table["fingerprint"].to_numpy()
            bits = own.view(np.uint64)
            pairs = list(block_pairs(table, starts, lambda i, j: np.bitwise_count(bits[i] ^ bits[j]) <= max_bits))
            if pairs:
                i, j = spanning_links(len(own), pairs)
                yield pa.record_batch([pa.array(own[i]), pa.array(own[j])], names=["a", "b"])

    return bucket_blocks(rows, bucket, "fingerprint").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others, by few differing bits.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest ``doc_id``
    of its group, itself included. Texts without a word (NULL, empty, white space) have fingerprint
    zero and are linked like any other. Repeated rows each come back; rows with a NULL ``doc_id``
    take part, and a group that has no other id gets a NULL ``component_id``. An empty table gives an
    empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle_words).checkpoint()
    first = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(rows, max_bits))
    labelled = first.join(groups, first.fingerprint == groups.node, "left") \
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(least, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
