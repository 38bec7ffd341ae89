"""Encoding and decoding against the sentencepiece library, on odd and random texts."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tidemark.llm.sentencepiece_codec import PieceCodec, default_model, encode_and_decode, read_model

TEXTS = ["", " ", "   ", "Hello world", "  two  spaces ", "\n\tTab\r\n", "▁x▁", "naïve café 東京 🙂🙂",
         "<s> </s> <unk> <0x0A>", "a\0b", "x" * 500, "aaaa " * 40, "ab" * 300 + " end", "́‍", "0123456789" * 12]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    letters = "abcdeéßñ  ▁.,-\n0123語𝄞ththeingion"
    return TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 90))) for _ in range(600)]


def test_ids_and_text_equal_the_library(path, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        codec = PieceCodec(f.read(), checked=False)
    ids, offsets = codec.encode(pa.array(texts))
    for t, a, b in zip(texts, offsets, offsets[1:]):
        own = ids[a:b].tolist()
        assert own == library.encode(t, add_eos=True), t
        assert codec.decode(own) == library.decode(own), t
    rng = random.Random(2)
    for _ in range(300):  # sequences that no text gives, with cut characters and special ids
        some = [rng.choice([0, 1, 2, rng.randrange(3, 259), rng.randrange(32000), 200, 172]) for _ in range(8)]
        assert codec.decode(some) == library.decode(some), some


def test_table(spark, make_docs, path, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [(i, t) for i, t in enumerate(texts[:60])] + [(98, None), (99, "long " * 20_000), (99, "long " * 20_000), (None, "x")]
    docs = make_docs(rows).withColumn("ids", F.lit("clash"))
    got = encode_and_decode(docs, read_model(spark, default_model())).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    want = sorted(((i, library.encode(t or "", add_eos=True), library.decode(library.encode(t or ""))) for i, t in rows), key=key)
    assert sorted(((r.doc_id, r.ids, r.decoded) for r in got), key=key) == want


def test_empty_table(spark, make_docs):
    assert encode_and_decode(make_docs([]), read_model(spark, default_model())).count() == 0
