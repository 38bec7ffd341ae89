"""Source mixing against a plain recomputation of sizes, targets and budgets."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tidemark.llm.mixing import apply_mix, mix


def expected_targets(sizes, weights=(1, 2, 3), most=3):
    """Share by weight; whatever exceeds a full source is shared again, until none is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while open_:
        left = sum(sizes.values()) - sum(target.values())
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: most * sizes[s] for s in full}
        open_ -= full
    return target


def test_targets_and_taken_words(make_docs):
    rng = random.Random(5)
    rows = [(i, rng.choice(["", " ", " x", "a\tb\x0bc "]) + " w" * rng.randrange(60), "en",
             rng.choice(["big"] * 12 + ["B", "é", "z", "tiny", None, ""])) for i in range(900)]
    rows += [(1000, None, None, "void"), (1001, "", None, "void"), (None, "a b", None, None), (7, "x y z", None, "big")]
    got = mix(make_docs(rows)).collect()
    assert len(got) == len(rows)
    sizes, taken, source = defaultdict(int), defaultdict(int), {r[0]: r[3] for r in rows}
    source[7] = "big" if source[7] == "big" else source[7]
    for r in rows:
        sizes[r[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    targets = expected_targets(sizes)
    rows_by_size = sorted((r[0] is None, r[0] or 0, len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))) for r in rows)
    assert rows_by_size == sorted((r.doc_id is None, r.doc_id or 0, r["size"]) for r in got)
    by_target = defaultdict(set)
    for r in got:
        by_target[(r.source_size, round(r.target, 6))].add(r.doc_id)
        taken[(r.source_size, round(r.target, 6))] += r.taken
        assert 0 <= r.taken <= 3 * r["size"]
    assert set(by_target) == {(sizes[s], round(float(t), 6)) for s, t in targets.items()}
    for (_, target), words in taken.items():
        assert words == pytest.approx(target, abs=1)


def test_same_result_for_any_partitioning(make_docs):
    rows = [(i, "w " * (i % 17), None, f"s{i % 4 * (i % 3)}") for i in range(300)]
    one, two = (sorted(map(tuple, mix(make_docs(rows, n)).collect())) for n in (1, 7))
    assert one == two


def test_empty_table(make_docs):
    assert mix(make_docs([])).count() == 0
    assert [r.taken for r in mix(make_docs([(1, None), (2, "")])).collect()] == [0, 0]


def test_mixed_corpus_has_the_words_taken(make_docs):
    rng = random.Random(11)
    rows = [(i, "".join(f"{rng.choice(['', ' '])}w{k}\n" for k in range(rng.randrange(30))), "en", f"s{i % 5 * (i % 2)}") for i in range(200)]
    docs = make_docs(rows)
    taken = {r.doc_id: r.taken for r in mix(docs).collect() if r.taken}
    got, texts = defaultdict(int), {r[0]: r[1] for r in rows}
    for r in apply_mix(docs).collect():
        assert texts[r.doc_id].startswith(r.text)
        got[r.doc_id] += len(r.text.split())
    assert got == taken and apply_mix(docs).schema == docs.schema
