"""Any order, batching or replay of a feed folds to the state a sequential replay would reach."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.config import CdcSpec
from tidemark.operators.cdc import apply_changes, feed_state, merge_states, payload_columns, visible_rows

SPEC = CdcSpec(keys=("k",))
SCHEMA = "k long, Op string, change_seq string, a string, b long, updated_at long"

event = st.tuples(
    st.integers(0, 3),                                   # key
    st.sampled_from(["I", "U", "D", "X", None]),         # operation, unknown and NULL included
    st.integers(0, 5),                                   # sequence, ties on purpose
    st.one_of(st.none(), st.sampled_from(["p", "q", "r"])),
    st.one_of(st.none(), st.integers(-2, 2)),
)


def sequential(events):
    """Replay each key's events one by one in (sequence, delete last, change_seq) order."""
    state = {}
    for k, op, seq, a, b, tie in sorted(events, key=lambda e: (e[0], e[2], e[1] == "D", e[5])):
        if op == "D":
            state[k] = None
            continue
        row = state.get(k) or {"a": None, "b": None}
        row = {"a": a if a is not None else row["a"], "b": b if b is not None else row["b"], "seq": seq}
        state[k] = row
    return {(k, r["a"], r["b"], r["seq"]) for k, r in state.items() if r is not None}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=25), st.lists(st.integers(0, 24), max_size=5),
       st.integers(1, 4), st.randoms())
def test_fold_equals_sequential_replay(spark, events, replays, batches, rnd):
    rows = [(k, op, f"{i:04d}", a, b, seq) for i, (k, op, seq, a, b) in enumerate(events)]
    feed = rows + [rows[i % len(rows)] for i in replays]       # exact replays of some events
    rnd.shuffle(feed)                                            # arrival order does not matter
    expected = sequential([(k, op, seq, a, b, tie) for k, op, tie, a, b, seq in rows])

    df = spark.createDataFrame(feed, SCHEMA)
    assert {tuple(r) for r in apply_changes(df, SPEC).collect()} == expected

    payload = payload_columns(df, SPEC)
    size = max(1, len(feed) // batches)
    parts = [feed[i:i + size] for i in range(0, len(feed), size)]
    states = None
    for part in parts:
        s = feed_state(spark.createDataFrame(part, SCHEMA), SPEC, payload)
        states = s if states is None else states.unionByName(s)
    merged = visible_rows(merge_states(states, SPEC), SPEC, payload)
    assert {tuple(r) for r in merged.collect()} == expected
