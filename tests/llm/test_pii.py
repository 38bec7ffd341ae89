"""Personal data and revealing terms; all people, addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tidemark.llm.pii import find_spans, luhn, personal_data, sanitise


def plain(text):
    """The definition taken literally."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


def test_base_spans():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    rng = random.Random(4)
    bits = ["a", "b.c", "@", "@", ".", "x-1", "+", "1", "25", "256", ".", " ", "-", "(", "4111 1111 1111 1111", "+1 (499) 555-6503",
            "me@mail.example.com", "10.0.0.1", "é", "_"]
    for _ in range(4000):
        t = "".join(rng.choices(bits, k=rng.randrange(1, 14)))
        assert personal_data(t) == plain(t), t
    assert len(personal_data("a" * 300_000 + "@example.com " + "7" * 300_000)) == 1


def test_revealing_terms_and_odd_rows(make_docs):
    rng = random.Random(5)
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    rows = [(i, prose(40)) for i in range(200)]
    rows += [(200 + i, f"{prose(10)} Quillfeather, jo@mail.example.com {prose(10)}") for i in range(6)]
    copied = f"{prose(8)} rarity sam@mail.example.com {prose(8)}"
    rows += [(300 + i, copied) for i in range(9)] + [(400, None), (401, ""), (None, "x@a.b"), (200, rows[200][1])]
    docs = make_docs(rows).withColumn("spans", F.lit("clash"))
    got = find_spans(docs).collect()
    assert len(got) == len(rows)
    texts = {}
    for i, t in rows:
        texts.setdefault(i, t)
    terms = {(r.doc_id, texts[r.doc_id][s.start:s.end]) for r in got for s in r.spans if s.kind == "term"}
    assert terms == {(200 + i, "Quillfeather") for i in range(6)}
    assert all([tuple(s) for s in r.base] == plain(texts[r.doc_id] or "") for r in got)
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert "<NAME>, <EMAIL> word" in clean[203] and clean[5] == texts[5] and clean[400] is None and clean[None] == "<EMAIL>"
    assert clean[300] == copied.replace("sam@mail.example.com", "<EMAIL>")
    assert sanitise(docs).schema == docs.schema
    assert find_spans(make_docs([])).count() == 0


def test_copies_of_a_passage_do_not_outvote_others(make_docs):
    rng = random.Random(6)
    prose = lambda n: " ".join(f"word{chr(97 + rng.randrange(26))}" for _ in range(n))
    rows = [(i, prose(40)) for i in range(100)] + [(200 + i, f"{prose(10)} Quillfeather, jo@mail.example.com {prose(10)}") for i in range(5)]
    rows += [(300 + i, rows[-1][1]) for i in range(30)]
    clean = {r.doc_id: r.text for r in sanitise(make_docs(rows)).collect()}
    assert not [i for i, t in clean.items() if "Quillfeather" in t]


def test_revealing_terms_far_from_the_address_and_without_it(make_docs):
    rng = random.Random(7)
    prose = lambda n: " ".join(f"word{chr(97 + rng.randrange(26))}" for _ in range(n))
    rows = [(i, prose(60)) for i in range(100)]
    rows += [(200 + i, f"(Quillfeather) {prose(30)} jo@mail.example.com {prose(20)} Quillfeather.") for i in range(6)]
    rows += [(300, f"{prose(10)} -- Quillfeather, {prose(10)}")]
    rows += [(400 + i, f"{prose(30)} Marlowquist {prose(30)} kim@mail.example.com {prose(5)}") for i in range(2)]
    clean = {r.doc_id: r.text for r in sanitise(make_docs(rows)).collect()}
    assert not [i for i, t in clean.items() if "Quillfeather" in t or "Marlowquist" in t]
    assert clean[200].startswith("(<NAME>) word") and clean[200].endswith(" <NAME>.") and " -- <NAME>, " in clean[300]
    assert all(clean[i] == t for i, t in rows[:100])


def test_addresses_with_very_many_zeros():
    assert personal_data("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]
    assert personal_data("1" * 5000 + ".1.1.1") == []
