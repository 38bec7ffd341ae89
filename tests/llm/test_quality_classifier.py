"""Quality scores: held-out accuracy on labelled documents, sparse rows against plain counting, odd texts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.llm import quality_classifier
from tidemark.llm.queries import score_quality


def test_sparse_rows_hold_scaled_counts():
    texts = ["Aé b, aé B aé aé", None, "", " \n", "x"]
    slots, values, offsets = quality_classifier.features(pa.array(texts))
    # aé, b, the comma; aé b twice, b and comma, comma and aé, b aé, and aé with itself
    counts = Counter([4, 2, 1, 2, 1, 1, 1, 1])
    length = math.sqrt(sum(c * c * n for c, n in counts.items()))
    assert np.diff(offsets).tolist() == [8, 0, 0, 0, 1] and len(set(slots[:8])) == 8
    assert np.allclose(sorted(values[:8]), sorted(c / length for c in counts.elements())) and values[8] == 1


def test_held_out_accuracy(spark, data_dir):
    scored = score_quality(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out and quality is not null").select("quality", "predicted").collect()
    right = [r.quality == r.predicted for r in rows]
    poor = [r.predicted == 0 for r in rows if r.quality == 0]
    assert len(rows) > 500 and np.mean(right) > 0.98 and np.mean(poor) > 0.95
    assert scored.count() == spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").count()


def test_odd_rows(make_docs, spark):
    rows = [(i, f"fine words number {i} stand here") for i in range(20)] + [(i, f"$$$ junk ### {i} ***") for i in range(20, 40)]
    docs = make_docs(rows + rows[:2] + [(None, "fine words"), (50, None), (51, ""), (52, "$$$ " * 300_000)]).withColumn("quality", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(40)] * 2 + [(50, 1), (51, None), (52, 7), (None, 1)], "doc_id long, quality int")
    weights = quality_classifier.learn(docs, labels, F.lit(True))
    scores = {}
    for r in quality_classifier.score(docs, weights).collect():
        scores.setdefault(r.doc_id, []).append(r.score)
    assert len(scores[0]) == 2 and len(scores) == 44 and scores[50] == scores[51]
    assert min(scores[i][0] for i in (*range(20), None)) > 0.8 and max(scores[i][0] for i in (*range(20, 40), 52)) < 0.2
    nothing = quality_classifier.learn(docs, labels.limit(0), F.lit(True))
    assert {r.score for r in quality_classifier.score(docs, nothing).collect()} == {0.5}
    assert quality_classifier.score(make_docs([]), weights).count() == 0
