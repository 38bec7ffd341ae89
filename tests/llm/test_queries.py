"""The personal data query's digest columns, on an invented text."""

from __future__ import annotations

import hashlib

from tidemark.llm.queries import find_personal_data


def test_personal_data_columns(make_docs, tmp_path):
    make_docs([(1, "é jo@mail.example.com and 10.0.0.1"), (2, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    one, two = find_personal_data(make_docs([]).sparkSession, str(tmp_path)).orderBy("doc_id").collect()
    spans = "email:2:21,ip:26:34"
    assert tuple(one) == (1, 1, 1, 0, 0, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert tuple(two) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
