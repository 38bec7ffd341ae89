"""Language identification: exact probabilities, accuracy on held-out texts, and odd rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.language_id import fit, identify, keep_identified, learn, posteriors

# Made-up languages: words are strung together from these syllables.
SYLLABLES = {"aa": "the ing and tion er st".split(), "bb": "que ment eau ré lle oi".split(), "cc": "der ung sch ich keit ü".split()}


def text(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    return [(i, text(rng, lang, rng.randrange(1, 80)), lang) for i in range(300) for lang in [rng.choice("aaab b c".split())[:1] * 2]
            if lang in SYLLABLES]


def test_posteriors_equal_enumeration():
    rng = np.random.default_rng(0)
    lengths, k = np.array([3, 0, 1, 6]), 3
    emission, step = rng.random((10, k)), rng.random((k, k))
    got, at = posteriors(emission, lengths, step), 0
    for n in lengths:
        want = np.zeros((n, k))
        for path in itertools.product(range(k), repeat=int(n)) if n else []:
            p = step[:, path[0]].sum() * np.prod([emission[at + i, s] for i, s in enumerate(path)])
            p *= np.prod([step[a, b] for a, b in zip(path, path[1:])])
            for i, s in enumerate(path):
                want[i, s] += p
        if n:
            np.testing.assert_allclose(got[at:at + n], want / want.sum(axis=1, keepdims=True))
        at += n


def test_long_texts_cross_blocks():
    rng = np.random.default_rng(1)
    emission, step = rng.random((1000, 2)), np.array([[0.9, 0.1], [0.2, 0.8]])
    ahead, back = np.zeros((1000, 2)), np.ones((1000, 2))
    now = np.array([0.5, 0.5])
    for i in range(1000):
        now = now @ step * emission[i]
        ahead[i] = now = now / now.sum()
    for i in range(998, -1, -1):
        back[i] = step @ (emission[i + 1] * back[i + 1])
        back[i] /= back[i].sum()
    want = ahead * back
    np.testing.assert_allclose(posteriors(emission, np.array([1000]), step), want / want.sum(axis=1, keepdims=True))


def test_held_out_accuracy_and_code_switching(make_docs, rows):
    docs = make_docs(rows)
    model = learn(docs, F.col("doc_id") % 5 != 0)
    got = {r.doc_id: r for r in identify(docs.withColumn("score", F.lit(1)), model).collect()}
    test = [(i, lang) for i, _, lang in rows if i % 5 == 0]
    assert sum(got[i].lang_pred == lang for i, lang in test) >= 0.97 * len(test)
    rng = random.Random(9)
    names, scores = model.label([text(rng, "aa", 30) + " " + text(rng, "bb", 10), text(rng, "cc", 50)])
    assert names == ["aa", "cc"] and 0.65 < scores[0] < 0.85 and scores[1] > 0.95


def test_text_without_spaces_is_seen_whole(rows):
    model = fit([t for _, t, _ in rows], [lang for *_, lang in rows])
    rng = random.Random(3)
    joined = lambda lang, words: text(rng, lang, words).replace(" ", "")
    names, scores = model.label([joined("aa", 5) + joined("bb", 200) + joined("aa", 5), joined("cc", 100)])
    assert names == ["bb", "cc"] and scores.min() > 0.7


def test_odd_rows(make_docs, rows):
    odd = [(900, None), (901, ""), (902, " 12 % "), (903, "the " * 200_000), (904, "x" * 100_000), (904, "x" * 100_000), (None, "sch")]
    docs = make_docs(odd)
    model = fit([t for _, t, _ in rows], [lang for *_, lang in rows])
    got = sorted(((r.doc_id or 0, r.lang_pred) for r in identify(docs, model).collect()))
    assert [g for g in got if g[0] < 904] == [(0, "cc"), (900, "und"), (901, "und"), (902, "und"), (903, "aa")] and len(got) == 7
    kept = keep_identified(docs, model)
    assert kept.schema == docs.schema and kept.where("doc_id < 903").count() == 0
    assert learn(docs, F.lit(True)) is None
    assert {r.lang_pred for r in identify(docs, None).collect()} == {"und"}
    assert identify(make_docs([]), model).count() == 0
