"""The stages in a row, on documents made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, make_docs, tmp_path):
    rng = random.Random(12)
    syllables = {"aa": "the ing and tion er st".split(), "bb": "que ment eau ré lle oi".split()}
    prose = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 4))) for _ in range(80))
    rows = [(i, prose(lang), lang, f"s{i % 4}") for i in range(60) for lang in [rng.choice(["aa", "bb"])]]
    rows += [(100 + i, rows[i][1], rows[i][2], "s1") for i in range(10)]
    rows += [(200, None, None, "s1"), (201, "12 34", None, "s2"), (202, prose("aa") + " jo@mail.example.com", "aa", "s3")]
    docs = make_docs(rows)
    sizes = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, "")
        assert k == 4 or out.columns == docs.columns
        path = os.path.join(tmp_path, str(k))
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        sizes.append(docs.count())
        if k == 2:
            texts = {r.doc_id: r.text for r in docs.collect()}
            assert texts[202].endswith(" <EMAIL>") and texts[5] == rows[5][1]
    assert sizes[:3] == [71, 61, 61] and sizes[3] == sizes[4] > 0
    assert docs.where("size(ids) < 2").count() == 0


def test_copies_go_by_id_and_text(spark, make_docs):
    rng = random.Random(5)
    one, two, three = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(3))
    docs = make_docs([(1, one), (2, one), (2, two), (None, one), (None, three), (None, three), (3, None), (3, None)])
    got = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert got.columns == docs.columns
    names = {one: "one", two: "two", three: "three", None: None}
    assert sorted(((r.doc_id, names[r.text]) for r in got.collect()), key=str) == \
        sorted([(1, "one"), (2, "two"), (3, None), (3, None), (None, "three"), (None, "three")], key=str)
    assert corpus_pipeline.one_of_each_group(spark, docs.limit(0), "").count() == 0
