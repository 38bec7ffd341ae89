"""Masking, silver cleansing, extracts and address forms agree with a plain Python model."""

from __future__ import annotations

import hashlib
import os
import re
import unicodedata

import pytest

from tidemark.plans import customers, governance

PLACEHOLDERS = {"", "n/a", "-", "none", "null"}


def _mask(value, method, keep):
    if method == "nullify" or value is None:
        return None
    value = str(value)
    if method == "hash":
        return hashlib.sha256(value.encode("utf-8")).hexdigest()
    if method == "redact":
        return "*" * len(value)
    k = keep or 0
    return value if len(value) <= k else "*" * (len(value) - k) + value[len(value) - k:]


def _policy(spark, tables):
    rules = spark.read.parquet(os.path.join(tables, "mask_rules.parquet")).collect()
    return {r.column_name: (r.method, r.keep_chars) for r in rules if r.table_name == "customer"}


def _key(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_column_masking(spark, tables):
    policy = _policy(spark, tables)
    current = customers.current_customers(spark, tables)
    expected = set()
    for r in current.collect():
        d = r.asDict()
        for c, (m, k) in policy.items():
            d[c] = _mask(d[c], m, k)
        expected.add(_key(d[c] for c in current.columns))
    assert {_key(r) for r in governance.column_masking(spark, tables).collect()} == expected


def _clean(v):
    if v is None:
        return None
    return None if v.strip(" 　\t\r\n").lower() in PLACEHOLDERS else v


def test_silver_and_extracts(spark, tables):
    policy = _policy(spark, tables)
    expected = {}
    for r in customers.current_customers_with_export(spark, tables).collect():
        d = {c: r[c] for c in governance.SILVER_COLUMNS}
        for c in ("name", "email", "phone", "status"):
            d[c] = _clean(d[c])
        d["email"] = None if d["email"] is None else unicodedata.normalize("NFKC", d["email"]).strip().lower()
        d["phone"] = None if d["phone"] is None else unicodedata.normalize("NFKC", d["phone"]).strip()
        d["status"] = "unknown" if d["status"] is None else d["status"].strip(" 　\t\r\n").lower()
        d["tags"] = [] if d["tags"] is None else d["tags"]
        for c, (m, k) in policy.items():
            if c in d:
                d[c] = _mask(d[c], m, k)
        expected[d["customer_id"]] = _key(d[c] for c in governance.SILVER_COLUMNS)
    silver = {r.customer_id: _key(r) for r in governance.silver_customer_publish(spark, tables).collect()}
    assert silver == expected

    grants = spark.read.parquet(os.path.join(tables, "access_grants.parquet")).collect()
    granted = {(g.principal, g.company_id) for g in grants if g.principal_type == "recipient"}
    rows = {cid: row for cid, row in expected.items()}
    want = {(p, cid) for (p, comp) in granted for cid, row in rows.items() if row[1] is not None and row[1] == comp}
    got = {(r.recipient, r.customer_id) for r in governance.recipient_extract(spark, tables).collect()}
    assert got == want


def test_cleanse_encoding(spark, tables):
    def form(v):
        return None if v is None else unicodedata.normalize("NFKC", v).strip()

    def postal(v):
        if v is None:
            return None
        v = re.sub(r"^〒", "", unicodedata.normalize("NFKC", v).strip())
        if re.fullmatch(r"[0-9]{7}", v):
            return v[:3] + "-" + v[3:]
        return v if re.fullmatch(r"[0-9]{3}-[0-9]{4}", v) else None

    expected = {(r.customer_id, r.address_no, postal(r.postal_code), form(r.prefecture), form(r.city),
                 form(r.line1), form(r.line2)) for r in customers.current_addresses(spark, tables).collect()}
    assert {tuple(r) for r in governance.cleanse_encoding(spark, tables).collect()} == expected


def test_preview_rows_come_from_the_current_table(spark, tables):
    current = {_key(r) for r in customers.current_customers(spark, tables).collect()}
    preview = [_key(r) for r in customers.table_preview(spark, tables).collect()]
    assert len(preview) == min(10, len(current)) == len(set(preview))
    assert set(preview) <= current
