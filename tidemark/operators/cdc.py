"""Apply a change feed to a keyed table (slowly changing dimension type 1).

The current state of a key is computed with one grouped aggregate, never with a per-key sort of
its events. For each key we keep, with ``max``:

* the order of its latest delete,
* the order of its latest upsert,
* for each payload column, ``struct(order, value)`` over upserts whose value is not NULL.

A key is live when its latest upsert is ordered after its latest delete; a column shows its value
when that value was written after the delete. ``max`` is associative, commutative and idempotent, so
partial states of any slice of the feed merge in any order and replays change nothing: the same
aggregate serves a batch run, a streaming run (per micro-batch states), daily merges and snapshots.
Spark computes it as a partial aggregate before the shuffle, so a hot key costs one row per map task.

Order of events is ``(sequence, source rank, is_delete, tiebreak)``: snapshot rows (rank 0) lose ties
against feed events (rank 1), and at an equal sequence a delete comes after upserts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.config import CdcSpec

ORDER = "__order"
IS_DELETE = "__is_delete"
DEL = "__del"
UPS = "__ups"
ROW = "__row"
_PREFIX = "__c_"

SNAPSHOT_RANK = 0
FEED_RANK = 1


def payload_columns(df: DataFrame, spec: CdcSpec) -> list[str]:
    """Columns carried into the target: everything except keys and feed metadata."""
    skip = set(spec.keys) | set(spec.feed_columns())
    return [c for c in df.columns if c not in skip and not c.startswith("__")]


def _order(spec: CdcSpec, rank: int, is_delete: Column, sequence: Column | None = None) -> Column:
    seq = F.col(spec.sequence) if sequence is None else sequence
    tie = F.col(spec.tiebreak).cast("string") if spec.tiebreak else F.lit(None).cast("string")
    return F.struct(
        seq.isNotNull().alias("has_seq"),
        seq.alias("seq"),
        F.lit(rank).alias("rank"),
        is_delete.alias("is_delete"),
        tie.alias("tie"),
    )


def mark_events(events: DataFrame, spec: CdcSpec) -> DataFrame:
    """Feed events that can be applied: non-NULL key and sequence, with their order and delete flag."""
    usable = F.col(spec.sequence).isNotNull()
    for k in spec.keys:
        usable = usable & F.col(k).isNotNull()
    is_delete = spec.is_delete()
    return (events.where(usable)
            .withColumn(IS_DELETE, is_delete)
            .withColumn(ORDER, _order(spec, FEED_RANK, F.col(IS_DELETE))))


def mark_snapshot(snapshot: DataFrame, spec: CdcSpec) -> DataFrame:
    """Snapshot rows as upserts at their own sequence value; a NULL sequence sorts before every event."""
    usable = F.lit(True)
    for k in spec.keys:
        usable = usable & F.col(k).isNotNull()
    if spec.tiebreak and spec.tiebreak not in snapshot.columns:
        snapshot = snapshot.withColumn(spec.tiebreak, F.lit(None).cast("string"))
    return (snapshot.where(usable)
            .withColumn(IS_DELETE, F.lit(False))
            .withColumn(ORDER, _order(spec, SNAPSHOT_RANK, F.lit(False))))


def _orderable(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType):
        return False
    if isinstance(dt, T.ArrayType):
        return _orderable(dt.elementType)
    if isinstance(dt, T.StructType):
        return all(_orderable(f.dataType) for f in dt.fields)
    return True


def state_aggregates(marked: DataFrame, spec: CdcSpec, payload: Sequence[str]) -> list[Column]:
    """Aggregate expressions that reduce marked events to the mergeable per-key state."""
    upsert = ~F.col(IS_DELETE)
    aggs = [
        F.max(F.when(F.col(IS_DELETE), F.col(ORDER))).alias(DEL),
        F.max(F.when(upsert, F.col(ORDER))).alias(UPS),
    ]
    if spec.ignore_null_updates:
        for c in payload:
            keep = upsert & F.col(c).isNotNull()
            if _orderable(marked.schema[c].dataType):
                aggs.append(F.max(F.when(keep, F.struct(F.col(ORDER).alias("o"), F.col(c).alias("v"))))
                            .alias(_PREFIX + c))
            else:
                aggs.append(F.max_by(F.when(keep, F.struct(F.col(ORDER).alias("o"), F.col(c).alias("v"))),
                                     F.when(keep, F.col(ORDER))).alias(_PREFIX + c))
    else:
        row = F.struct(*[F.col(c) for c in payload])
        aggs.append(F.max_by(F.when(upsert, F.struct(F.col(ORDER).alias("o"), row.alias("v"))),
                             F.when(upsert, F.col(ORDER))).alias(ROW))
    return aggs


def event_rows_as_state(marked: DataFrame, spec: CdcSpec, payload: Sequence[str]) -> DataFrame:
    """Each marked event as a one-event state row, with no aggregation.

    Merging these rows with a stored state in one :func:`merge_states` gives the same result as
    first reducing them with :func:`change_state`, with one aggregate instead of two.
    """
    upsert = ~F.col(IS_DELETE)
    cols = [F.col(k) for k in spec.keys]
    cols += [F.when(F.col(IS_DELETE), F.col(ORDER)).alias(DEL), F.when(upsert, F.col(ORDER)).alias(UPS)]
    if spec.ignore_null_updates:
        for c in payload:
            keep = upsert & F.col(c).isNotNull()
            cols.append(F.when(keep, F.struct(F.col(ORDER).alias("o"), F.col(c).alias("v"))).alias(_PREFIX + c))
    else:
        row = F.struct(*[F.col(c) for c in payload])
        cols.append(F.when(upsert, F.struct(F.col(ORDER).alias("o"), row.alias("v"))).alias(ROW))
    return marked.select(*cols)


def change_state(marked: DataFrame, spec: CdcSpec, payload: Sequence[str]) -> DataFrame:
    """Per-key state of a slice of marked events (see :func:`mark_events`)."""
    return marked.groupBy(*spec.keys).agg(*state_aggregates(marked, spec, payload))


def merge_states(states: DataFrame, spec: CdcSpec) -> DataFrame:
    """Merge partial per-key states (a union of any number of them) into one state per key."""
    merged = []
    for c in states.columns:
        if c in spec.keys:
            continue
        if c == ROW or not _orderable(states.schema[c].dataType):
            merged.append(F.max_by(F.col(c), F.col(c)["o"]).alias(c))
        else:
            merged.append(F.max(c).alias(c))
    return states.groupBy(*spec.keys).agg(*merged)


def _visible_columns(spec: CdcSpec, payload: Sequence[str]) -> list[Column]:
    deleted = F.col(DEL)
    cols = []
    for c in payload:
        if c == spec.sequence:
            cols.append(F.col(UPS)["seq"].alias(c))
        elif spec.ignore_null_updates:
            s = F.col(_PREFIX + c)
            cols.append(F.when(deleted.isNull() | (s["o"] > deleted), s["v"]).alias(c))
        else:
            cols.append(F.col(ROW)["v"][c].alias(c))
    return cols


def _is_live() -> Column:
    deleted = F.col(DEL)
    return F.col(UPS).isNotNull() & (deleted.isNull() | (F.col(UPS) > deleted))


def visible_rows(state: DataFrame, spec: CdcSpec, payload: Sequence[str]) -> DataFrame:
    """Live rows of a per-key state: keys, then payload columns in their original order."""
    return state.where(_is_live()).select(*[F.col(k) for k in spec.keys], *_visible_columns(spec, payload))


def apply_changes(events: DataFrame, spec: CdcSpec, snapshot: DataFrame | None = None) -> DataFrame:
    """Current state of a change feed, optionally bootstrapped from a full snapshot.

    Events with a NULL key or sequence are not applied. An event deletes only when the spec's delete
    condition is TRUE; every other event, whatever its operation code, upserts. Snapshot rows are
    upserts at their own sequence value and lose ties against events.
    """
    payload = payload_columns(events, spec)
    marked = mark_events(events, spec).select(*spec.keys, *payload, ORDER, IS_DELETE)
    if snapshot is not None:
        snap = mark_snapshot(snapshot, spec).select(*spec.keys, *payload, ORDER, IS_DELETE)
        marked = marked.unionByName(snap)
    return visible_rows(change_state(marked, spec, payload), spec, payload)


def snapshot_state(snapshot: DataFrame, spec: CdcSpec, payload: Sequence[str]) -> DataFrame:
    """Per-key state of a full snapshot, mergeable with feed states."""
    marked = mark_snapshot(snapshot, spec).select(*spec.keys, *payload, ORDER, IS_DELETE)
    return change_state(marked, spec, payload)


def feed_state(events: DataFrame, spec: CdcSpec, payload: Sequence[str]) -> DataFrame:
    """Per-key state of a slice of the change feed, mergeable with other states."""
    marked = mark_events(events, spec).select(*spec.keys, *payload, ORDER, IS_DELETE)
    return change_state(marked, spec, payload)


def target_schema(events: DataFrame, spec: CdcSpec) -> T.StructType:
    """Schema of the current-state table derived from the feed's schema."""
    payload = payload_columns(events, spec)
    return T.StructType([events.schema[c] for c in (*spec.keys, *payload)])
