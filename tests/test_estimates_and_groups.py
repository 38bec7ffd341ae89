"""Estimates stay within their stated error; entity groups and matches equal brute-force answers."""

from __future__ import annotations

import os
import unicodedata
import re
from collections import defaultdict

import pytest

from tests.oracle import duck
from tidemark.plans import customers, governance

STRICT_LOWER = re.compile(r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}$")


def _email_key(v):
    if v is None:
        return None
    k = unicodedata.normalize("NFKC", v).strip().lower()
    return k if STRICT_LOWER.match(k) and not k.endswith("\n") else None


def _phone_key(v):
    if v is None:
        return None
    k = unicodedata.normalize("NFKC", v).strip()
    if k.startswith("+81"):
        k = "0" + k[3:]
    k = "".join(ch for ch in k if ch in "0123456789")
    return k if len(k) in (10, 11) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_entity_groups_match_union_find(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    live = customers.current_customers_with_export(spark, tables).select("customer_id", "email", "phone").collect()
    parent = {r.customer_id: r.customer_id for r in live}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for r in live:
        for k in (("e", _email_key(r.email)), ("p", _phone_key(r.phone))):
            if k[1] is not None:
                by_key[k].append(r.customer_id)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for c in parent:
        groups[find(c)].append(c)
    expected = {(c, min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g}
    got = {tuple(r) for r in governance.customer_entity_groups(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_record_matching_matches_brute_force(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    live = customers.current_customers_with_export(spark, tables).select("customer_id", "email", "updated_at").collect()
    by_key = defaultdict(list)
    for r in live:
        k = _email_key(r.email)
        if k is not None:
            by_key[k].append(r)
    expected = set()
    for k, rs in by_key.items():
        if len(rs) >= 2:
            best = max(rs, key=lambda r: (r.updated_at is not None, r.updated_at or 0, -r.customer_id))
            expected.add((k, best.customer_id, tuple(sorted(r.customer_id for r in rs)), len(rs)))
    got = {(r.match_key, r.survivor_id, tuple(r.members), r.member_count)
           for r in governance.record_matching(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_lag_percentiles_within_ten_percent(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    exact = {r[0]: r[1:] for r in duck(tables).execute("""
        WITH l AS (SELECT CAST(timezone('UTC', commit_ts) AS DATE) AS d,
                          (epoch_us(commit_ts) - epoch_us(updated_at)) / 1e6 AS lag
                   FROM customer_cdc WHERE updated_at IS NOT NULL)
        SELECT d, count(*), quantile_disc(lag, 0.5), quantile_disc(lag, 0.9) FROM l GROUP BY d""").fetchall()}
    got = {r.commit_date: r for r in customers.replication_lag_percentiles(spark, tables).collect()}
    assert set(got) == set(exact)
    for d, (n, p50, p90) in exact.items():
        r = got[d]
        assert r.rows == n
        assert abs(r.p50_lag_seconds - p50) <= 0.1 * abs(p50)
        assert abs(r.p90_lag_seconds - p90) <= 0.1 * abs(p90)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_daily_active_within_five_percent(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    exact = dict(duck(tables).execute("""
        SELECT CAST(timezone('UTC', updated_at) AS DATE), count(DISTINCT customer_id)
        FROM customer_cdc WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.change_date: r.active_customers for r in customers.approx_daily_active_customers(spark, tables).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_components_of_a_long_chain(spark):
    from tidemark.operators.components import connected_components
    links = [(i, i + 1) for i in range(1, 60)] + [(21_000, 20_000), (5, 5), (None, 7), (300, 300)] + [(n, 100) for n in range(101, 130)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{n: 1 for n in range(1, 61)}, 20_000: 20_000, 21_000: 20_000, **{n: 100 for n in range(100, 130)}}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
