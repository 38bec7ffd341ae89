"""Cutting texts into words at byte level, for whole Arrow batches at once."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

CRC_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    CRC_TABLE = np.where(CRC_TABLE & 1, CRC_TABLE >> 1 ^ 0xEDB88320, CRC_TABLE >> 1).astype(np.uint32)
SHORT = 32  # bytes

GAP, WORD, SIGN = 0, 1, 2


def _kinds(others: int, white: int) -> np.ndarray:
    kinds = np.full(256, others, dtype=np.uint8)
    kinds[[*range(9, 14), 32]] = white
    for first, last in ((ord("0"), ord("9")), (ord("A"), ord("Z")), (ord("a"), ord("z")), (128, 255)):
        kinds[first:last + 1] = WORD
    return kinds


LETTERS_AND_DIGITS = _kinds(GAP, GAP)
WITH_SIGNS = _kinds(SIGN, GAP)


def _translated(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table.tobytes()), dtype=np.uint8)


@dataclass
class Words:
    """The words of many texts in a row: ``distinct`` ones, the number ``at`` each place, and how many each text has."""

    distinct: pa.LargeBinaryArray
    at: np.ndarray
    counts: np.ndarray

    def lengths(self) -> np.ndarray:
        """Bytes of each distinct word."""
        return np.diff(self._bytes()[1])

    def checksums(self) -> np.ndarray:
        """CRC-32 of each distinct word: the first bytes of all words side by side, the rest of long ones each."""
        data, ends = self._bytes()
        order = np.argsort(ends[:-1] - ends[1:], kind="stable")
        start, size = ends[order], ends[order + 1] - ends[order]
        going_on = np.searchsorted(-size, -np.arange(SHORT), side="left")
        sums = np.full(len(order), 0xFFFFFFFF, dtype=np.uint32)
        for place, n in enumerate(going_on):
            sums[:n] = CRC_TABLE[(sums[:n] ^ data[start[:n] + place]) & 255] ^ sums[:n] >> 8
        sums = ~sums
        for k in range(np.searchsorted(-size, -SHORT, side="left")):
            sums[k] = zlib.crc32(data[start[k] + SHORT:start[k] + size[k]], int(sums[k]))
        out = np.empty_like(sums)
        out[order] = sums
        return out

    def _bytes(self) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.distinct):
            return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
        _, ends, data = self.distinct.buffers()
        return np.frombuffer(data, dtype=np.uint8), np.frombuffer(ends, dtype=np.int64)[:len(self.distinct) + 1]

    def runs(self, size: int) -> np.ndarray:
        """Places at which a run of ``size`` words within one text starts."""
        left = np.repeat(np.cumsum(self.counts), self.counts) - np.arange(len(self.at))
        return np.flatnonzero(left >= size)


def cut_words(texts: pa.Array, kinds: np.ndarray = LETTERS_AND_DIGITS) -> Words:
    """Cut texts into runs of bytes of one kind, with A-Z as a-z; bytes of kind ``GAP`` belong to no word.

    ``kinds`` gives the kind of each byte value. All bytes of characters beyond ASCII must share a
    kind, so that none is cut in two. A NULL text has no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][:len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[ends[0]:ends[-1]] if raw is not None else np.empty(0, dtype=np.uint8)
    ends = ends - ends[0]
    kind = _translated(data, kinds)
    start = np.empty(len(data), dtype=bool)
    start[:1] = True
    np.not_equal(kind[1:], kind[:-1], out=start[1:])
    start[ends[:-1][np.diff(ends) > 0]] = True
    inside = kind != GAP
    start &= inside
    before = np.concatenate([[0], np.cumsum(start)])
    letters = _translated(data[inside], LOWER)
    begin = np.flatnonzero(start[inside])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [
        None, pa.py_buffer(np.append(begin, len(letters)).astype(np.int64)), pa.py_buffer(letters)]).dictionary_encode()
    return Words(words.dictionary, words.indices.to_numpy(), np.diff(before[ends]))
