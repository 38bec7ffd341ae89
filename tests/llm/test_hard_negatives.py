"""Hard negatives against inner products of all pairs, over small blocks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives
from tidemark.llm.hard_negatives import mine, packed_planes, scores


@pytest.mark.parametrize("largest", [1, 130, 1 << 17])
def test_scores_are_exact_inner_products(largest):
    rng = np.random.default_rng(largest)
    anchors, rows = (rng.integers(-largest, largest + 1, (n, 21)) for n in (5, 40))
    assert (scores(anchors, packed_planes(rows)) == rows @ anchors.T).all()


def expected(rows, is_anchor, positives=5, negatives=10):
    known = {}
    for i, label, v in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole = (label, [math.floor(256 * float(np.float32(x))) for x in v])
            known[i] = min(known.get(i, whole), whole)
    out = []
    for a, (label, v) in known.items():
        if not is_anchor(a):
            continue
        near = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (_, w) in known.items() if len(w) == len(v))
        for p, j in [s for s in near if s[1] != a and known[s[1]][0] == label][:positives]:
            fitting = [s for s in near if known[s[1]][0] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            out += [(a, j, rank, i, -p, -s) for rank, (s, i) in enumerate(fitting[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 4096])
def test_negatives_of_odd_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", block)
    rng = np.random.default_rng(4)
    rows = [(i, int(rng.integers(0, 3)), np.round(rng.normal(size=12), 1).tolist()) for i in range(120)]
    rows += [(i + 200, *rows[i][1:]) for i in range(0, 60, 5)] + rows[:3]  # ties, and whole rows that repeat
    rows += [(5, 0, [0.0] * 12), (300, None, rows[0][2]), (310, 1, None), (320, 1, [1.0, None]), (330, 1, [math.inf] * 12),
             (340, 1, [math.nan] * 12), (350, 1, []), (360, 2, [1.0]), (370, 2, [2.0]), (None, 1, rows[1][2]), (380, 7, rows[2][2])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>") \
        .withColumn("anchor", F.lit("clash")).withColumn("vector", F.lit(1)).withColumn("row_block", F.lit(1))
    found = mine(df, F.col("vec_id") % 10 == 0).collect()
    want = expected(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, found)) == want and len(want) > 200


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mine(df, F.col("vec_id") % 10 == 0).count() == 0
