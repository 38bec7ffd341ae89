"""SimHash fingerprints and groups against a plain all-pairs version."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import buckets
from tidemark.llm.simhash_dedup import fingerprint, fingerprint_links, near_duplicates
from tidemark.operators.components import connected_components


def plain_fingerprint(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        low = low.replace(c, " ")
    words = [w for w in low.split(" ") if w]
    if not words:
        return 0
    h = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_groups(values):
    """Least index reachable over values at most 4 bits apart."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if label[j] < label[i] and (a ^ b).bit_count() <= 4:
                    label[i], changed = label[j], True
    return label


def test_fingerprint():
    for t in [None, "", " \n", "One", "ÀB c d", "a b c d e f", "x " * 40, "A\x0bb\x0cC d\re"]:
        assert fingerprint(t) == plain_fingerprint(t)


def test_groups_of_documents(make_docs):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [[rng.choice(words) for _ in range(rng.choice([3, 60, 300]))] for _ in range(25)]
    texts = [None, "", " ", "a"]
    for b in base:
        for _ in range(rng.randrange(1, 7)):
            t = list(b)
            if rng.random() < 0.7:
                t[rng.randrange(len(t))] = rng.choice(words)
            texts.append(" ".join(t))
    texts += texts[-5:]
    want = plain_groups([plain_fingerprint(t) for t in texts])
    docs = make_docs(list(enumerate(texts))).withColumn("fingerprint", F.lit("clash")).withColumn("node", F.lit(1))
    got = near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(want))
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{plain_fingerprint(t):016x}" for i, t in enumerate(texts)}


@pytest.mark.parametrize("block_rows", [5, 1024])
def test_links_of_a_crowded_bucket(spark, monkeypatch, block_rows):
    monkeypatch.setattr(buckets.bucket_blocks, "__defaults__", (None, block_rows))
    rng = random.Random(8)
    values = [rng.getrandbits(64) for _ in range(20)]
    for v in values[:4]:
        values += [v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(30)]
    values = list(dict.fromkeys(values))
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    got = {r.node: r.component for r in connected_components(fingerprint_links(df)).collect()}
    groups = {}
    for v, label in zip(signed, plain_groups(values)):
        groups.setdefault(label, []).append(v)
    assert got == {v: min(g) for g in groups.values() if len(g) > 1 for v in g}


def test_empty_table(make_docs):
    assert near_duplicates(make_docs([])).count() == 0
