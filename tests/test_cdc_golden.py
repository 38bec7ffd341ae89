"""Change application on a small hand-written feed that covers ties, deletes, NULLs and replays."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

from tidemark.config import CdcSpec
from tidemark.operators.cdc import apply_changes

SPEC = CdcSpec(keys=("customer_id",), tiebreak=None)

SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("Op", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("balance", T.DoubleType()),
    T.StructField("updated_at", T.LongType()),
])

# Rows in arrival order; the note beside each says what it exercises.
FEED = [
    (1, "I", "a@example.com", 10.0, 1),
    (1, "U", None, 20.0, 2),             # NULL keeps the email
    (2, "I", "b@example.com", 10.0, 1),
    (2, "D", None, None, 3),
    (2, "U", "late@example.com", 99.0, 2),  # a late update cannot undo the delete
    (3, "I", "c@example.com", 10.0, 1),
    (3, "D", None, None, 2),
    (3, "I", None, 30.0, 3),             # a re-insert does not inherit the email
    (4, "I", "old@example.com", 10.0, 1),
    (4, "U", None, 40.0, 3),
    (4, "U", "new@example.com", 20.0, 2),   # a late event still supplies the email
    (5, "U", "e@example.com", 50.0, 1),  # an update of an unseen key inserts
    (5, "U", "e@example.com", 50.0, 1),  # exact replay
    (6, "D", "f@example.com", 60.0, 1),  # a delete wins the tie
    (6, "U", "f@example.com", 60.0, 1),
    (7, "D", None, None, 1),             # delete of an unseen key
    (8, "X", "no-at-sign", 80.0, 1),     # unknown operation is an upsert
    (9, None, "i@example.com", 90.0, 1),  # NULL operation is an upsert
    (10, "I", "j@example.com", 10.0, None),  # NULL sequence is not applied
    (None, "I", "k@example.com", 10.0, 1),   # NULL key is not applied
]

EXPECTED = {
    (1, "a@example.com", 20.0, 2),
    (3, None, 30.0, 3),
    (4, "new@example.com", 40.0, 3),
    (5, "e@example.com", 50.0, 1),
    (8, "no-at-sign", 80.0, 1),
    (9, "i@example.com", 90.0, 1),
}


def test_golden_feed(spark):
    feed = spark.createDataFrame(FEED, SCHEMA)
    out = apply_changes(feed, SPEC)
    assert out.columns == ["customer_id", "email", "balance", "updated_at"]
    assert {tuple(r) for r in out.collect()} == EXPECTED


def test_golden_feed_in_any_order_and_batches(spark):
    from tidemark.operators.cdc import feed_state, merge_states, payload_columns, visible_rows

    feed = spark.createDataFrame(list(reversed(FEED)), SCHEMA)
    payload = payload_columns(feed, SPEC)
    first = spark.createDataFrame(FEED[:9], SCHEMA)
    second = spark.createDataFrame(FEED[5:], SCHEMA)  # overlaps: a replay of rows 5..8
    states = feed_state(first, SPEC, payload).unionByName(feed_state(second, SPEC, payload))
    out = visible_rows(merge_states(states, SPEC), SPEC, payload)
    assert {tuple(r) for r in out.collect()} == EXPECTED
    assert {tuple(r) for r in apply_changes(feed, SPEC).collect()} == EXPECTED


def test_snapshot_rows_lose_ties_and_survive(spark):
    snap_schema = T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("balance", T.DoubleType()),
        T.StructField("updated_at", T.LongType()),
    ])
    snapshot = spark.createDataFrame(
        [(1, "snap@example.com", 1.0, 2), (11, "keep@example.com", 5.0, None), (11, None, 6.0, None)],
        snap_schema)
    feed = spark.createDataFrame(FEED, SCHEMA)
    out = {r.customer_id: tuple(r) for r in apply_changes(feed, SPEC, snapshot=snapshot).collect()}
    # the event at the same sequence wins the balance; its NULL email leaves the snapshot's value
    assert out[1] == (1, "snap@example.com", 20.0, 2)
    # a customer that never changed is kept; tied snapshot rows take the greatest value per column
    assert out[11] == (11, "keep@example.com", 6.0, None)


def test_decimal_and_list_columns_pass_through(spark):
    schema = T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("Op", T.StringType()),
        T.StructField("balance", T.DecimalType(12, 2)),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("updated_at", T.LongType()),
    ])
    rows = [(1, "I", Decimal("1.50"), ["a"], 1), (1, "U", None, [], 2), (2, "I", None, None, 1)]
    out = {r.customer_id: r for r in apply_changes(spark.createDataFrame(rows, schema), SPEC).collect()}
    assert out[1].balance == Decimal("1.50") and out[1].tags == []
    assert out[2].tags is None
