"""Quality counts against a plain version, and the learned verdict on texts made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tidemark.llm.quality_votes import judge

WORD = r"[^\x20\x09-\x0D]+"


def plain(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_and_base_rule(make_docs):
    rng = random.Random(6)
    texts = [None, "", " \t\n", "𝄞 é\x0b#", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 30, "l\nl\n \nl", "a\xa0b c"]
    texts += [" ".join(rng.choice("abc|") * rng.randrange(1, 3) for _ in range(rng.randrange(90))).replace("c ", "c\n") for _ in range(60)]
    texts += [" ".join(map(str, range(30))) * 3, texts[20]]
    docs = make_docs(list(enumerate(texts))).withColumn("words", F.lit(1)).withColumn("kept", F.lit("clash"))
    for r in judge(docs).collect():
        want = plain(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_verdict_without_labels(make_docs):
    rng = random.Random(2)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(900)]

    def sentence():
        return " ".join(rng.choices(words, k=rng.randrange(5, 15))).capitalize() + "."

    good = ["\n".join(sentence() for _ in range(rng.randrange(6, 30))) for _ in range(150)]
    bad = [" ".join(w + rng.choice(["###", "$$$", "&&&"]) for w in rng.choices(words, k=100)) for _ in range(40)]
    bad += ["!! ".join(rng.choices(words, k=100)).upper() + "\n|\n|\n|" for _ in range(20)]
    got = {r.doc_id: r.kept for r in judge(make_docs(list(enumerate(good + bad)))).collect()}
    assert all(got[i] for i in range(150)) and not any(got[i] for i in range(150, 210))


def test_empty_table_and_long_text(make_docs):
    assert judge(make_docs([])).count() == 0
    row = judge(make_docs([(1, " ".join(map(str, range(300_000))) + " 0 1 2 3 4 5 6 7")])).first()
    assert (row.n_words, row.n_repeat_words) == (300_008, 16)


def test_no_python_on_executors(make_docs):
    plan = judge(make_docs([(1, "a")]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
