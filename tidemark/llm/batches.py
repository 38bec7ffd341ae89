"""Arrow batches: walking long texts in bounded pieces, and rows of a group without splitting it."""

from __future__ import annotations

import ctypes
import gc
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

TEXT_BYTES = 2 << 20


def by_text_bytes(batches: Iterator[pa.RecordBatch], column: int, limit: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of the string column, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(lengths, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def give_memory_back() -> None:
    """Return freed memory to the system. A worker process serves later tasks and stages, too."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
    if trim is not None:
        trim(0)


def map_texts(df: DataFrame, column: str, function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
              schema: StructType | str, limit: int = TEXT_BYTES, done: Callable[[], None] | None = None) -> DataFrame:
    """Apply ``function`` to Arrow batches of ``df`` that hold a bounded amount of text each.

    ``done`` is called at the end of a task, to drop what ``function`` has kept for later batches.
    """
    at = df.columns.index(column)

    def run(batches):
        for piece in by_text_bytes(batches, at, limit):
            out = function(piece)
            if out is not None and out.num_rows:
                yield out
            del piece, out
        if done is not None:
            done()
        give_memory_back()

    return df.mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 50_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from rows sorted by ``keys``, with the row at which each group starts.

    A table is handed on once it has ``rows`` rows; its last group waits for the next one, as it may
    go on. Memory is bounded by ``rows`` and the largest group.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            starts = _starts(table, keys)
            last = int(starts[-1])
            if last:
                yield table.slice(0, last), starts[:-1]
            held = table.slice(last).to_batches()
            count = table.num_rows - last
    if count:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, _starts(table, keys)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for k in keys:
        values = table[k].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
