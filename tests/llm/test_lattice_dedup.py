"""Embedding links against all pairs, and the lattice decoder against a search of its neighbours."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import buckets
from tidemark.llm.lattice_dedup import cells, near_duplicate_vectors, nearest_e8, shortest_e8


def test_decoder_finds_the_nearest_point():
    x = np.random.default_rng(0).normal(size=(3000, 8)) * 3
    near = nearest_e8(x)
    assert len(shortest_e8()) == 240 and (near.sum(axis=1) % 2 == 0).all()
    assert (((2 * near) % 2).sum(axis=1) % 8 == 0).all()
    own = ((x - near) ** 2).sum(axis=1)
    others = ((x[:, None] - near[:, None] - shortest_e8()) ** 2).sum(axis=2).min(axis=1)
    assert (own <= others + 1e-9).all() and own.max() <= 1 + 1e-9


@pytest.mark.parametrize("size", [16, 64, 768])
def test_close_vectors_meet_and_others_do_not_at_any_size(size):
    rng = np.random.default_rng(5)
    a, other = rng.normal(size=(2, 1500, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    other -= (a * other).sum(axis=1, keepdims=True) * a
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    met = lambda b: (cells(a)[:, :, :, None] == cells(b)[:, :, None, :]).any(axis=(1, 2, 3)).mean()
    assert met(0.9 * a + np.sqrt(1 - 0.81) * other) > 0.95
    assert met(other) < 0.05


def expected(rows):
    unit = {}
    for k, (_, v) in enumerate(rows):
        if v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            a = np.array(v, dtype=np.float32).astype(np.float64)
            unit[k] = a / np.linalg.norm(a)
    links = {k: [m for m in unit if m != k and len(unit[m]) == len(a) and a @ unit[m] >= 0.9] for k, a in unit.items()}
    out = []
    for k, (i, _) in enumerate(rows):
        seen, todo = {k}, [k]
        while todo:
            new = set(links.get(todo.pop(), [])) - seen
            seen |= new
            todo += new
        ids = [rows[m][0] for m in seen if rows[m][0] is not None]
        out.append((i, len(links.get(k, [])), min(ids, default=None), i is not None and i == min(ids)))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_rows", [16, 1024])
def test_links_and_groups(spark, monkeypatch, block_rows):
    monkeypatch.setattr(buckets.bucket_blocks, "__defaults__", (None, block_rows))
    rng = np.random.default_rng(2)
    vectors = [v for _ in range(30) for c in [rng.normal(size=24)] for v in c + rng.normal(size=(rng.integers(1, 9), 24)) * 0.12]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    rows += [(500 + i, rows[0][1]) for i in range(20)] + [(600, [x * 2 for x in rows[3][1]]), (None, rows[5][1])]
    rows += [(700, None), (701, []), (702, [0.0] * 24), (703, [1.0, None]), (704, [float("nan")] * 24), (705, [1.0, 2.0]), (706, [1.0, 2.0]), (707, [1e-30, 2e-30])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("size", F.lit("clash"))
    assert sorted(map(tuple, near_duplicate_vectors(df).collect()), key=str) == expected(rows)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
