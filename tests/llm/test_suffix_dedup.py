"""Repeated passages against a plain search of every 100-byte run."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import buckets, suffix_dedup
from tidemark.llm.suffix_dedup import common_prefixes, remove_repeats, suffix_array


def test_suffix_array_and_prefixes():
    rng = np.random.default_rng(0)
    text = rng.integers(0, 3, size=40 * 12).astype(np.int16)
    text[200:320] = text[:120]
    order, rank = suffix_array(text)
    plain = sorted(range(len(text)), key=lambda i: text[i:].tolist())
    assert order.tolist() == plain and (order[rank] == np.arange(len(text))).all()
    shared = common_prefixes(text, order, rank, 12, 100)
    for k in range(1, len(text)):
        a, b = text[order[k - 1]:], text[order[k]:]
        n = min(len(a), len(b))
        same = next((i for i in range(n) if a[i] != b[i]), n)
        assert shared[k] == min(same, 100)


def test_each_run_lies_around_one_anchor():
    rng = np.random.default_rng(1)
    texts = [rng.integers(97, 123, size=n).astype(np.uint8) for n in (70_000, 0, 99, 100, 5_000)]
    texts.append(np.append(texts[4][:2_000], texts[0][:500]))
    ends = np.cumsum([len(x) for x in texts])
    at, anchor, around, start, end = suffix_dedup.anchors(np.concatenate(texts), ends)
    runs = [k for a, b in zip(start, end) for k in range(a, b - 99)]
    assert runs == [k for a, b in zip([0, *ends], ends) for k in range(a, b - 99)]
    assert (start <= at).all() and (at + suffix_dedup.GRAM <= end).all() and (end - start < 2 * 100).all()
    known = set(zip(anchor[start < ends[4]], around[start < ends[4]]))
    again = start >= ends[4]
    assert sum(k not in known for k in zip(anchor[again], around[again])) < 8  # only where the copied passages end


def plain(rows):
    """Bytes left, judging every run of 100 bytes on the input; equal rows are one document."""
    seen, out = set(), {}
    for doc, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            run = raw[i:i + 100]
            if run in seen:
                gone[i:i + 100] = b"\x01" * 100
            seen.add(run)
        out[doc, text] = bytes(b for b, g in zip(raw, gone) if not g), sum(a < b for a, b in zip(b"\0" + bytes(gone), bytes(gone)))
    return sorted((doc or -1, len((text or "").encode()), out[doc, text][1], out[doc, text][0]) for doc, text in rows)


@pytest.mark.parametrize("block_rows", [8, 1024])
def test_same_as_plain_search(make_docs, monkeypatch, block_rows):
    monkeypatch.setattr(buckets.bucket_blocks, "__defaults__", (None, block_rows))
    rng = random.Random(3)
    words = ["th", "er", "é", "on", "an", "re", " ", " ", "\n", "語"]
    prose = lambda n: "".join(rng.choices(words, k=n))
    passages = [prose(n) for n in (50, 60, 70, 90, 200, 400)]
    rows = []
    for i in range(120):
        parts = [prose(rng.randrange(80)) for _ in range(4)]
        parts[1:1] = [rng.choice(passages)] * rng.choice([0, 1, 1, 2])
        rows.append((i, "".join(parts)))
    edited = list(rows[7][1])
    for i in range(15):
        edited[rng.randrange(len(edited))] = "x"
        rows.append((200 + i, "".join(edited)))
    rows += [(300, rows[3][1]), (3, rows[3][1]), (301, None), (302, ""), (303, "a" * 700), (304, "ab" * 300), (305, "short"), (None, rows[4][1])]
    got = remove_repeats(make_docs(rows).withColumn("start", F.lit("clash"))).collect()
    assert sorted((r.doc_id or -1, r.n_bytes, len(r.removed), bytes(r.kept)) for r in got) == plain(rows)


def test_many_small_tables(make_docs, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_CONTEXTS", 8)
    assert remove_repeats(make_docs([])).count() == 0
    text = " ".join(map(str, range(40_000)))
    got = {r.doc_id: len(r.kept) for r in remove_repeats(make_docs([(1, text), (2, "x" + text)])).collect()}
    assert got == {1: len(text), 2: 1}


def test_passage_in_very_many_surroundings(make_docs, monkeypatch):
    monkeypatch.setattr(buckets.bucket_blocks, "__defaults__", (None, 4))
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = letters(130)
    rows = [(i, letters(60) + passage + letters(60)) for i in range(1, 91)]
    got = remove_repeats(make_docs(rows)).collect()
    assert sorted((r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept)) for r in got) == plain(rows)


def test_surroundings_are_shuffled_once(make_docs):
    keyed = suffix_dedup._keyed(make_docs([(1, "a" * 200), (2, "b" * 200)]))
    marks = keyed.select(F.lit(7).cast("long").alias("anchor"), "doc", "text_key", F.lit(80).alias("place"), F.lit(False).alias("covered"))
    execution = suffix_dedup.compare(keyed, marks)._jdf.queryExecution()
    mode = keyed.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    steps = execution.explainString(mode).split("\n\n")
    assert sum(") Exchange\n" in s and "content#" in s for s in steps) == 1
