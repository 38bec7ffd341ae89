"""Importance weights and draws against plain Python, feature by feature."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tidemark.llm.queries import draw_like_benchmark


def buckets(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, targets):
    found = [(i, *buckets(t)) for i, t in docs]
    raw, wanted = Counter(b for _, _, f in found for b in f), Counter(b for t in targets for b in buckets(t)[1])
    total, total_wanted = sum(raw.values()), sum(wanted.values())

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (total + 10000) / ((raw[b] + 1) * (total_wanted + 10000))))

    rows = []
    for i, words, f in found:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words >= 20])
    drawn = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k for k, r in enumerate(drawn[:5 * len(drawn) // 100], 1)}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


def test_weights_scores_and_draws(make_docs, spark, tmp_path):
    rng = random.Random(3)
    common, rare = ["The", "of", "Ünd", "x1", "a-b", "naïve"], ["Query", "plan", "Spark's", "日本 語"]
    docs = [(i, " ".join(rng.choices(common + rare * (i % 9 == 0), k=rng.randint(10, 90)))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, "..., !"), (503, "word " * 70_000), (504, "y" * 300_000), (505, docs[0][1])]
    targets = [" ".join(rng.choices(rare, k=40)) for _ in range(20)] + [None, ""]
    make_docs(docs).withColumn("n", F.lit("clash")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, t) for t in targets], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    want = expected(docs, targets)
    assert sorted(map(tuple, draw_like_benchmark(spark, str(tmp_path)).collect())) == want
    assert sum(r[4] is not None for r in want) >= 17


def test_empty_and_repeated_rows(make_docs, spark, tmp_path):
    from tidemark.llm.importance_resampling import resample

    none = make_docs([])
    assert resample(none, none).count() == 0
    twice = resample(make_docs([(1, "a b c")] * 2 + [(None, "a")]), none, percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in twice) == [1, 2, 3] and twice[0].weight is not None
