"""SentencePiece encoding and decoding for vocabularies of merged pieces, in Arrow batches."""

from __future__ import annotations

import codecs
import heapq
import os
from collections.abc import Iterable
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.batches import map_texts

SPACE = "▁"
NONE = 1 << 24
CACHED_SEGMENTS = 150_000
BATCH_BYTES = 1 << 20
LONG_SEGMENT = 48
SIDE_BY_SIDE = 8192  # segments whose agendas fit in a processor's cache together


def _each_invalid_byte(error: UnicodeError):
    return "�", error.start + 1


codecs.register_error("tidemark-each-byte", _each_invalid_byte)


def segments(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Cut texts before every run of spaces, with the one that encoding puts in front.

    Returns the distinct segments, the number of each segment of all texts in a row, and the number
    of segments of each text.
    """
    spaced = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
    spaced = pa.concat_arrays([pc.binary_join_element_wise(" ", spaced, "").cast(pa.large_string())])
    ends = np.frombuffer(spaced.buffers()[1], dtype=np.int64)[spaced.offset:][:len(spaced) + 1]
    data = np.frombuffer(spaced.buffers()[2], dtype=np.uint8)[:ends[-1]]
    space = data == ord(" ")
    start = space.copy()
    start[1:] &= ~space[:-1]
    start[ends[:-1]] = True
    start[ends[:-1][np.diff(ends) == 1]] = False  # an empty text has no segment, not even the space before it
    begin = np.flatnonzero(start)
    own = np.add.reduceat(start, ends[:-1], dtype=np.int64) if len(spaced) else np.zeros(0, dtype=np.int64)
    if (np.diff(ends) == 1).any():
        data, begin = _without(data, ends[:-1][np.diff(ends) == 1], begin)
    flat = pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(np.append(begin, len(data))), pa.py_buffer(data))
    coded = flat.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), own


def _without(data: np.ndarray, drop: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.delete(data, drop), begin - np.searchsorted(drop, begin)


class PieceCodec:
    """Encodes and decodes as the sentencepiece library does with the same model.

    Text becomes a sequence of symbols, one per character, and an agenda of adjacent symbol pairs
    that form a piece is worked off by score, equal scores from the left: the best pair is merged and
    its two new neighbours join the agenda. No piece holds a space after another character, so merges
    never cross the start of a word; each distinct word is encoded once and kept for later texts.
    """

    def __init__(self, model: bytes, checked: bool = True):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        normal, byte, control, unknown = 1, 6, 3, 2
        spec, pieces = proto.normalizer_spec, proto.pieces
        words = {p.piece: i for i, p in enumerate(pieces) if p.type == normal}
        if (proto.trainer_spec.model_type != 2 or spec.precompiled_charsmap or spec.remove_extra_whitespaces
                or not spec.add_dummy_prefix or not spec.escape_whitespaces
                or any(p.type not in (normal, byte, control, unknown) for p in pieces)
                or any(SPACE in p.lstrip(SPACE) for p in words)):
            raise ValueError("the model must merge pairs within words, without normalisation or own symbols")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model) if checked else None
        self.end_id = next(i for i, p in enumerate(pieces) if p.type == control and p.piece == "</s>")
        self.unknown_id = next(i for i, p in enumerate(pieces) if p.type == unknown)
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(pieces) if p.type == byte}
        self.words = words
        # Symbols are piece ids; characters that only occur inside pieces get numbers behind them.
        letters = sorted({c for w in words for c in w} - set(words))
        self.symbols = words | {c: len(pieces) + k for k, c in enumerate(letters)}
        self.width = len(pieces) + len(letters) + 1
        # The better a piece's score, the lower its rank. Only runs of spaces share a score, so a
        # rank names one piece in segments that start with a single space.
        scores = np.array([p.score for p in pieces])
        self.by_rank = np.argsort(-scores, kind="stable").astype(np.int32)
        self.rank = np.searchsorted(-scores[self.by_rank], -scores).astype(np.int32)
        if len({pieces[i].score for w, i in words.items() if w.strip(SPACE)}) < len([w for w in words if w.strip(SPACE)]):
            raise ValueError("pieces of the model share a score")
        merges = sorted((self.symbols[w[:k]] * self.width + self.symbols[w[k:]], int(self.rank[i]))
                        for w, i in words.items() for k in range(1, len(w))
                        if w[:k] in self.symbols and w[k:] in self.symbols)
        self.pairs = np.array([*(m[0] for m in merges), np.iinfo(np.int64).max], dtype=np.int64)
        self.merged = np.array([*(m[1] for m in merges), NONE], dtype=np.int32)
        self.surface = [bytes([int(p.piece[3:5], 16)]) if p.type == byte else b"" if p.type == control
                        else " ⁇ ".encode() if p.type == unknown else p.piece.replace(SPACE, " ").encode()
                        for p in pieces]
        self.codes = np.full(0x110000, -1, dtype=np.int32)
        for c, i in self.symbols.items():
            if len(c) == 1:
                self.codes[ord(c)] = i
        self.forget()

    def forget(self) -> None:
        """Drop the words encoded so far."""
        self.known: dict[str, int] = {}
        self.pool = np.empty(0, dtype=np.int32)
        self.starts = np.zeros(1, dtype=np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by the end id, and the offset of each text."""
        if len(self.known) > CACHED_SEGMENTS:
            self.forget()
        distinct, at, own = segments(texts)
        find, fresh = self.known.get, []
        numbers = [find(s, -1) for s in distinct]
        for k, n in enumerate(numbers):
            if n < 0:
                numbers[k] = len(self.known)
                self.known[distinct[k]] = numbers[k]
                fresh.append(distinct[k])
        if fresh:
            ids, lengths = self._encode_segments(fresh)
            self.pool = np.concatenate([self.pool, ids])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        at = np.array(numbers, dtype=np.int64)[at]
        begin, size = self.starts[at], self.starts[at + 1] - self.starts[at]
        done = np.concatenate([[0], np.cumsum(size)])
        offsets = np.concatenate([[0], done[np.cumsum(own)] + np.arange(1, len(own) + 1)])
        # Positions in the pool: count on from each segment's start.
        take = np.arange(done[-1]) + np.repeat(begin - done[:-1], size)
        out = np.full(offsets[-1], self.end_id, dtype=np.int32)
        keep = np.ones(len(out), dtype=bool)
        keep[offsets[1:] - 1] = False
        out[keep] = self.pool[take]
        return out, offsets

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of ids: pieces joined and byte pieces read as UTF-8.

        The space that encoding puts before a text is dropped from the first piece.
        """
        surface = self.surface
        parts = [surface[i] for i in ids]
        if parts and not parts[-1]:
            parts.pop()
        first = next((k for k, p in enumerate(parts) if p), None)
        if first is not None and parts[first] is not surface[self.unknown_id]:
            parts[first] = parts[first].removeprefix(b" ")
        if b"" in parts:  # control pieces within the text end a character that bytes had begun
            return "".join([b"".join(g).decode(errors="tidemark-each-byte") for _, g in groupby(parts, bool)])
        return b"".join(parts).decode(errors="tidemark-each-byte")

    def _encode_segments(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct segments in a row and their numbers; compared with the library's."""
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        sizes = np.array([len(s) if not s.startswith("  ") else NONE for s in segments])
        for low, high in ((0, 8), (8, 12), (12, 20), (20, LONG_SEGMENT)):
            rows = np.flatnonzero((sizes > low) & (sizes <= high))
            for rows in np.array_split(rows, -(-rows.size // SIDE_BY_SIDE)) if rows.size else []:
                found.append((rows, *self._merge_short([segments[r] for r in rows])))
        for r in np.flatnonzero(sizes > LONG_SEGMENT):
            ids = self._merge_long(segments[r])
            found.append((np.array([r]), ids, np.array([len(ids)])))
        lengths = np.zeros(len(segments), dtype=np.int64)
        for rows, _, counts in found:
            lengths[rows] = counts
        starts = np.cumsum(lengths) - lengths
        out = np.empty(int(lengths.sum()), dtype=np.int32)
        for rows, ids, counts in found:
            out[np.arange(len(ids)) + np.repeat(starts[rows] - (np.cumsum(counts) - counts), counts)] = ids
        if self.library is not None:
            theirs = self.library.encode([s[1:] for s in segments], num_threads=1)
            theirs = [t or [self.words[SPACE]] for t in theirs]  # a space alone is what the library adds itself
            if [len(t) for t in theirs] != lengths.tolist() or [i for t in theirs for i in t] != out.tolist():
                wrong = next(s for s, t, a, n in zip(segments, theirs, starts, lengths) if t != out[a:a + n].tolist())
                raise ValueError(f"encoding differs from the library's for {wrong!r}")
        return out, lengths

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that two symbols form; ``NONE`` where they form none."""
        key = left.astype(np.int64) * self.width + right
        at = np.searchsorted(self.pairs, key)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.merged[at], NONE)

    def _merge_short(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Work off the agendas of many short segments side by side, one merge in each at a time.

        Segments are columns; ``rank[i]`` belongs to the pair of the symbols ``i`` and ``i + 1``.
        """
        lengths = np.array([len(s) for s in segments])
        wide = int(lengths.max()) + 1
        points = np.array([s.replace(" ", SPACE) for s in segments], dtype=f"U{wide}").view(np.uint32)
        points = points.reshape(-1, wide).T.astype(np.int32)
        places = np.arange(wide, dtype=np.int32)[:, None]
        used = places < lengths
        # Characters without a symbol never merge; their code point is kept below -1.
        symbols = self.codes[points]
        symbols = np.where(used, np.where(symbols < 0, -2 - points, symbols), -1)
        rank = self._look_up(symbols[:-1], symbols[1:])
        rows, final = np.arange(len(segments)), np.empty_like(symbols)
        while True:
            best = (rank * 64 + places[:-1]).min(axis=0)
            active = best < NONE * 64
            if active.mean() < 0.8:
                final[:, rows] = symbols
                symbols, rank, rows, best = symbols[:, active], rank[:, active], rows[active], best[active]
                if not rows.size:
                    break
                active = np.ones(len(rows), dtype=bool)
            at = np.where(active, best % 64, wide)
            n, k = np.flatnonzero(active), at[active]
            symbols[k, n] = self.by_rank[best[active] // 64]
            symbols[:-1] = np.where(places[:-1] > at, symbols[1:], symbols[:-1])
            symbols[-1] = -1
            rank[:-1] = np.where(places[:-2] > at, rank[1:], rank[:-1])
            rank[-1] = NONE
            rank[k, n] = self._look_up(symbols[k, n], symbols[np.minimum(k + 1, wide - 1), n])
            n, k = n[k > 0], k[k > 0] - 1
            rank[k, n] = self._look_up(symbols[k, n], symbols[k + 1, n])
        final = final.T
        return self._with_bytes(final[final != -1], (final != -1).sum(axis=1))

    def _with_bytes(self, flat: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spell symbols that are no piece as UTF-8 bytes."""
        odd = np.flatnonzero((flat < 0) | (flat >= len(self.rank)))
        if not odd.size:
            return flat.astype(np.int32), counts
        outer = {i: c for c, i in self.symbols.items() if i >= len(self.rank)}
        spelled = [self._spell(outer[s] if s >= 0 else chr(-2 - s)) for s in flat[odd].tolist()]
        sizes = np.ones(len(flat), dtype=np.int64)
        sizes[odd] = [len(s) for s in spelled]
        out = np.repeat(flat, sizes)
        for start, ids in zip((np.cumsum(sizes) - sizes)[odd].tolist(), spelled):
            out[start:start + len(ids)] = ids
        owner = np.repeat(np.arange(len(counts)), counts)
        return out.astype(np.int32), np.bincount(owner, weights=sizes, minlength=len(counts)).astype(np.int64)

    def _spell(self, char: str) -> list[int]:
        return [self.byte_ids[b] for b in char.encode()] if self.byte_ids else [self.unknown_id]

    def _merge_long(self, segment: str) -> np.ndarray:
        """Work off one segment's agenda in a heap."""
        text = segment.replace(" ", SPACE)
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        agenda: list[tuple[int, int, str]] = []

        def add(i: int, j: int) -> None:
            if i >= 0 and j < len(parts):
                piece = self.words.get(parts[i] + parts[j])
                if piece is not None:
                    heapq.heappush(agenda, (int(self.rank[piece]), i, parts[i] + parts[j]))

        for i in range(len(parts) - 1):
            add(i, i + 1)
        while agenda:
            _, i, piece = heapq.heappop(agenda)
            j = after[i]
            if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != piece:
                continue
            parts[i], parts[j] = piece, None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            add(before[i], i)
            add(i, after[i])
        ids: list[int] = []
        for p in parts:
            if p is not None:
                ids += [self.words[p]] if p in self.words else self._spell(p)
        return np.array(ids, dtype=np.int32)


@lru_cache(maxsize=2)
def _codec(model: bytes, checked: bool) -> PieceCodec:
    return PieceCodec(model, checked)


def read_model(spark, path: str) -> bytes:
    """The model file's bytes, read by Spark, so that the path may be in any store it reaches."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def default_model() -> str:
    """Path of the 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_and_decode(docs: DataFrame, model: bytes, checked: bool = True) -> DataFrame:
    """Token ids of every text, and the text that they decode to.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``ids`` (array of int, with the end id last) and ``decoded`` (string). NULL and empty
    texts have the end id alone and decode to an empty string; repeated rows each come back. With
    ``checked``, each distinct word's ids are compared with the sentencepiece library's, batch by
    batch, and a difference stops the job. The model (about half a megabyte) travels with the tasks.
    """
    rows = docs.select("doc_id", "text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = _codec(model, checked)
        ids, offsets = codec.encode(batch.column(1))
        flat = ids.tolist()
        decoded = [codec.decode(flat[a:b]) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
        return pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                                pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_texts(rows, "text", run, f"doc_id {kind}, ids array<int>, decoded string", BATCH_BYTES,
                     done=lambda: _codec(model, checked).forget())
