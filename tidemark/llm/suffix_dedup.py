"""Removal of passages that repeat anywhere in a corpus, by suffix arrays over shards of it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_texts, whole_groups
from tidemark.llm.buckets import bucket_blocks
from tidemark.session import ensure_checkpoint_dir

LENGTH = 100
GRAM = 24
REACH = LENGTH - GRAM  # how far before an anchor a passage that holds it can start; under 128
BLOCK_CONTEXTS = 2048
LINE = 32
LAST = (1 << 63) - 1

PIECE = 1 << 15  # bytes hashed at once, few enough for a processor's cache

_BASE = 0x9E3779B97F4A7C15
_POWERS, _INVERSE = (np.cumprod(np.append(np.uint64(1), np.full(PIECE - 1, x, dtype=np.uint64)), dtype=np.uint64)
                     for x in (_BASE, pow(_BASE, -1, 1 << 64)))


def _order(keys: np.ndarray, bits: int) -> np.ndarray:
    """Places of keys in their order, of which each fits into ``bits``.

    Sorting numbers that hold both key and place, if they can, is several times faster than ``argsort``.
    """
    if keys.max(initial=0) >> 63 - bits:
        return np.argsort(keys)
    return np.sort(keys << bits | np.arange(len(keys))) & (1 << bits) - 1


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the place of each.

    Larsson-Sadakane: suffixes ordered by ``h`` symbols get their order by ``2 h`` from the places of
    the suffixes ``h`` further on. Only groups that are still equal are sorted again.
    """
    n = len(text)
    bits = n.bit_length()
    used = np.bincount(text) > 0
    width = int(used.sum()).bit_length()
    h = (63 - bits) // width
    symbols = np.append(np.cumsum(used)[text], np.zeros(h, dtype=np.int64))
    first = symbols[:n]
    for k in range(1, h):
        first = first << width | symbols[k:n + k]
    order = _order(first, bits)
    place = np.zeros(n + 1, dtype=np.int64)  # behind the end, smaller than anything

    def settle(slots: np.ndarray, suffixes: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Give each group of equal keys the slot of its first suffix; return where groups go on."""
        new = np.append(True, keys[1:] != keys[:-1])
        heads = np.flatnonzero(new)
        place[suffixes] = np.repeat(slots[heads] + 1, np.diff(np.append(heads, len(keys))))
        return ~(new & np.append(new[1:], True))

    open_ = np.flatnonzero(settle(np.arange(n), order, first[order]))
    while open_.size:
        suffixes = order[open_]
        keys = place[suffixes] << bits | place[suffixes + h]
        again = _order(keys, bits)
        order[open_] = suffixes = suffixes[again]
        open_ = open_[settle(open_, suffixes, keys[again])]
        h *= 2
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.arange(n)
    return order, rank


def common_prefixes(text: np.ndarray, order: np.ndarray, rank: np.ndarray, width: int, most: int) -> np.ndarray:
    """Symbols, up to ``most``, that each suffix shares with the one before it in the order.

    Kasai: a suffix shares at least one symbol less than the suffix that starts one symbol earlier.
    ``text`` is laid out in lines of ``width`` symbols, which are worked off side by side, up to seven
    symbols at a time.
    """
    n = len(text)
    sevens = np.append(text.astype(np.uint64) + np.uint64(1), np.zeros(7, dtype=np.uint64))
    for step in (1, 2, 3):  # makes two symbols, four, and seven, as one of eight is there twice
        sevens[:-step] |= sevens[step:] << np.uint64(9 * step)
    before = np.append(n, order)[rank]  # behind the end for the first, which shares nothing
    shared = np.zeros(n, dtype=np.int64)
    known = np.zeros(n // width, dtype=np.int64)
    lines = np.arange(len(known)) * width
    for t in range(width):
        known = np.maximum(known - 1, 0)
        going, a, b = np.arange(len(known)), lines + t + known, before[t::width] + known
        while going.size:
            differ = sevens[a] ^ sevens[b]
            same = np.bitwise_count((differ & -differ) - np.uint64(1)) // 9  # symbols below the lowest bit that differs
            known[going] += same
            on = np.flatnonzero((same == 7) & (known[going] < most))
            going, a, b = going[on], a[on] + 7, b[on] + 7
        known = np.minimum(known, most)
        shared[t::width] = known
    return shared[order]


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` values in a row."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def _piece_anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    n = len(data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * _POWERS[:n], out=sums[1:])

    def hashed(start, end):
        x = (sums[end] - sums[start]) * _INVERSE[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))

    value = hashed(slice(0, n - GRAM + 1), slice(GRAM, n + 1))
    # The lowest bits tell the place, so of equal hashes the first one is taken.
    least = _sliding(value & ~np.uint64(PIECE - 1) | np.arange(len(value), dtype=np.uint64), REACH + 1, np.minimum)
    new = np.append(True, least[1:] != least[:-1])
    new[ends[(ends > 0) & (ends < len(new))]] = True
    first = np.flatnonzero(new)
    end = np.minimum(np.append(first[1:], len(new)) - 1 + LENGTH, ends[np.searchsorted(ends, first, side="right")])
    whole = end - first >= LENGTH
    first, end = first[whole], end[whole]
    at = (least[first] & np.uint64(PIECE - 1)).astype(np.int64)
    return at, value[at].view(np.int64), hashed(first, end).view(np.int64), first, end


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of texts laid end to end: places, hashes, hashes of the text around each, its starts and its ends.

    Every run of ``LENGTH`` bytes has one anchor, the run of ``GRAM`` bytes in it with the least hash, so
    equal passages have equal anchors at equal places wherever they stand. The text around an anchor is
    what the runs that have it cover; no run stands in it twice. Where a piece of the data ends, it is
    split in two, each with the same anchor.
    """
    step = PIECE - LENGTH + 1
    found = [[np.empty(0, dtype=np.int64)] * 5]
    for begin in range(0, len(data) - LENGTH + 1, step):
        at, value, around, start, end = _piece_anchors(data[begin:begin + PIECE], ends - begin)
        found.append([at + begin, value, around, start + begin, end + begin])
    return tuple(map(np.concatenate, zip(*found)))


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and where each text starts and the last one ends."""
    texts = texts.cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][:len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw else np.empty(0, dtype=np.uint8)
    return data[edges[0]:edges[-1]], edges - edges[0]


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Cut bytes into values of the given sizes."""
    edges = np.append(0, np.cumsum(sizes, dtype=np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(edges), pa.py_buffer(data)]).cast(pa.binary())


def _around(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the text around anchors starts and ends."""
    at = place >> 14
    return at - (place >> 7 & 127), at + GRAM + (place & 127)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
                       F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))


def _repeats(around_new: np.ndarray, *own: np.ndarray) -> np.ndarray:
    """Rows that repeat the surroundings of the first row of their group at another place than its own."""
    first = np.maximum.accumulate(np.where(around_new, np.arange(len(around_new)), 0))
    return np.any([x != x[first] for x in own], axis=0)


def text_anchors(keyed: DataFrame) -> DataFrame:
    """``(anchor, around, doc, text_key, place)`` of all texts' anchors.

    ``place`` also tells, in seven bits each, how far the text around the anchor goes on before and behind it.

    Where a batch holds the same anchor in the same surroundings more than once, only the first is left
    to compare; the others are known to repeat it and come out with a NULL ``around`` and an ``anchor``
    that deals them out evenly. A passage that stands in a third of all texts is thus reduced before it
    is shuffled.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        data, edges = _bytes(batch.column(3))
        at, anchor, around, start, end = anchors(data, edges[1:])
        if not len(at):
            return None
        text = np.searchsorted(edges, at, side="right") - 1
        doc, key = batch.column(1).to_numpy()[text], batch.column(2).to_numpy()[text]
        place = at - edges[text] << 14 | at - start << 7 | end - at - GRAM
        order = np.lexsort((place, key, doc, around, anchor))
        anchor, around, doc, key, place = (x[order] for x in (anchor, around, doc, key, place))
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (around[1:] != around[:-1]))
        known = _repeats(new, doc, key, place)
        anchor = np.where(known, key * 31 + place, anchor)
        keep = np.flatnonzero(new | known)
        return pa.record_batch([pa.array(anchor[keep]), pa.array(around[keep], mask=known[keep]), pa.array(doc[keep]),
                                pa.array(key[keep]), pa.array(place[keep])],
                               names=["anchor", "around", "doc", "text_key", "place"])

    return map_texts(keyed, "text", run, "anchor long, around long, doc long, text_key long, place long")


def sift(found: DataFrame) -> DataFrame:
    """Sort out the anchors that stand more than once: ``(anchor, doc, text_key, place, covered)``.

    An anchor whose surroundings stand earlier, too, is ``covered`` with all of them. The first one of
    each surroundings comes out uncovered if the anchor has others, as parts of them may be alike. An
    anchor that stands alone is dropped. Sorted rows stream by, so no group is held.
    """
    names = ["anchor", "around", "doc", "text_key", "place"]

    def run(batches):
        carry, waiting = None, False
        for batch in batches:
            known = batch.filter(pc.is_null(batch.column(1)))
            if known.num_rows:
                yield pa.record_batch([known.column(0), *known.columns[2:], pa.array(np.ones(known.num_rows, dtype=bool))],
                                      names=["anchor", "doc", "text_key", "place", "covered"])
            rows = [c.to_numpy() for c in batch.filter(pc.is_valid(batch.column(1))).columns]
            if not len(rows[0]):
                continue
            old = carry is not None
            if old:
                rows = [np.append(c, r) for c, r in zip(carry, rows)]
            anchor, around, doc, key, place = rows
            other = np.append(True, anchor[1:] != anchor[:-1])
            new = other | np.append(True, around[1:] != around[:-1])
            covered = _repeats(new, doc, key, place)
            group = np.cumsum(other) - 1
            several = np.bincount(group[new])[group] > 1
            out = covered | new & several
            out[0] &= not old or waiting
            last = np.flatnonzero(new)[-1]
            carry = [r[last:last + 1] for r in rows]
            waiting = not several[last] and (last > 0 or not old or waiting)
            yield pa.record_batch([pa.array(x[out]) for x in (anchor, doc, key, place, covered)],
                                  names=["anchor", "doc", "text_key", "place", "covered"])

    return found.repartition("anchor").sortWithinPartitions(*names) \
        .mapInArrow(run, "anchor long, doc long, text_key long, place long, covered boolean")


def surroundings(keyed: DataFrame, marks: DataFrame) -> DataFrame:
    """Fetch the bytes around anchors: ``content`` beside ``(anchor, doc, text_key, place, parts)``."""
    wanted = marks.groupBy("doc", "text_key").agg(F.collect_list(F.struct("anchor", "place", "parts")).alias("wanted"))
    # With all columns, as the texts' last use has them, both uses share one shuffle.
    texts = keyed.join(wanted, ["doc", "text_key"]).select("doc", "text_key", "wanted", "text", "doc_id")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, edges = _bytes(batch.column(3))
        counts = pc.list_value_length(batch.column(2)).to_numpy()
        anchor, place, parts = batch.column(2).flatten().flatten()
        start, end = _around(place.to_numpy())
        size = end - start
        begin = start + np.repeat(edges[:-1], counts)
        content = data[np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())]
        doc, key = (np.repeat(batch.column(k).to_numpy(), counts) for k in (0, 1))
        return pa.record_batch([anchor, pa.array(doc), pa.array(key), place, parts, _binary(content, size)],
                               names=["anchor", "doc", "text_key", "place", "parts", "content"])

    return map_texts(texts, "text", run, "anchor long, doc long, text_key long, place long, parts int, content binary")


def _stretches(contents: list[bytes], *own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join contents that overlap in their text: the first content of each stretch, its place, and all symbols.

    ``own`` are document, text and place of each content. Symbols are bytes plus one; a zero ends each stretch,
    and zeros fill the last line. Bytes that several contents hold are laid out, and sorted, only once.
    """
    doc, key, start = own
    end = start + np.fromiter(map(len, contents), dtype=np.int64, count=len(contents))
    by = np.lexsort((end, start, key, doc))
    doc, key, start, end = doc[by], key[by], start[by], end[by]
    before = np.append(0, end[:-1])
    new = np.append(True, (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])) | (start > before)
    known = np.where(new, 0, before - start)
    raw = np.frombuffer(b"".join([contents[k][n:] for k, n in zip(by.tolist(), known.tolist())]), dtype=np.uint8)
    heads = np.flatnonzero(new)
    sizes = np.add.reduceat(end - start - known, heads)
    text = np.zeros(-(-(len(raw) + len(heads)) // LINE) * LINE, dtype=np.int16)
    text[np.arange(len(raw)) + np.repeat(np.arange(len(heads)), sizes)] = raw.astype(np.int16) + 1
    return by[heads], np.append(0, np.cumsum(sizes + 1)[:-1]), text


def repeated_passages(contents: list[bytes], doc: np.ndarray, key: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(doc, key, start, end)`` of what runs of ``LENGTH`` bytes cover that stand earlier in the contents, too.

    The contents make up one text with a suffix array; suffixes between which the common prefix never
    falls under ``LENGTH`` begin with the same run, and all but the earliest of them repeat it.
    """
    head, begin, text = _stretches(contents, doc, key, start)
    order, rank = suffix_array(text)
    groups = np.flatnonzero(common_prefixes(text, order, rank, LINE, LENGTH) < LENGTH)
    # Stretches are laid out in the order of their documents, so the earliest suffix is the first in the text.
    earliest = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.append(groups, len(order))))
    hit = np.zeros(len(text) + 1, dtype=np.int8)
    hit[order[order != earliest]] = 1
    ends = np.flatnonzero(text == 0)
    hit[:-1][np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(text)) < LENGTH] = 0
    change = np.diff(hit, prepend=0)
    first, behind = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    line = np.searchsorted(begin, first, side="right") - 1
    from_ = start[head[line]] + first - begin[line]
    return doc[head[line]], key[head[line]], from_, from_ + behind - first - 1 + LENGTH


def _alike(anchor: np.ndarray, place: np.ndarray, contents: list[bytes]) -> np.ndarray:
    """Contents that may share a run of ``LENGTH`` bytes around their anchor with another one.

    Such a run goes on for half of what the anchor leaves of it to the left or to the right at least, so
    the two contents agree in one of these halves. Anchors that meet by chance do not.
    """
    half = REACH // 2
    offset = (place >> 7 & 127).tolist()
    found = np.zeros(len(contents), dtype=bool)
    for side in ([c[o - half:o] if o >= half else b"" for c, o in zip(contents, offset)],
                 [c[o + GRAM:o + GRAM + half] for c, o in zip(contents, offset)]):
        code = np.array([xxhash.xxh64_intdigest(x) if len(x) == half else k for k, x in enumerate(side)], dtype=np.uint64)
        order = np.lexsort((code, anchor))
        same = (anchor[order][1:] == anchor[order][:-1]) & (code[order][1:] == code[order][:-1])
        found[order[1:][same]] = found[order[:-1][same]] = True
    return np.flatnonzero(found)


def compare(keyed: DataFrame, marks: DataFrame) -> DataFrame:
    """``(doc, text_key, start, end)`` of what repeats around uncovered anchors that are the same."""

    def shard(table: pa.Table) -> pa.RecordBatch | None:
        contents = table["content"].to_pylist()
        lines = _alike(table["anchor"].to_numpy(), table["place"].to_numpy(), contents)
        if len(lines) < 2:
            return None
        doc, key, place = (table[c].to_numpy()[lines] for c in ("doc", "text_key", "place"))
        doc, key, start, end = repeated_passages([contents[k] for k in lines], doc, key, _around(place)[0])
        return pa.record_batch([pa.array(doc), pa.array(key), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
                               names=["doc", "text_key", "start", "end"]) if len(doc) else None

    def run(batches):
        for table, starts in whole_groups(batches, ["anchor", "low", "high"], BLOCK_CONTEXTS):
            cuts = starts[np.diff(starts // BLOCK_CONTEXTS, prepend=-1) > 0].tolist()
            for begin, behind in zip(cuts, [*cuts[1:], table.num_rows]):
                found = shard(table.slice(begin, behind - begin))
                if found is not None:
                    yield found

    anchored = marks.where("NOT covered").drop("covered")
    return bucket_blocks(anchored, ["anchor"], "text_key", lambda counted: surroundings(keyed, counted), fold=4) \
        .mapInArrow(run, "doc long, text_key long, start int, end int")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut out of every text the bytes of passages of ``LENGTH`` bytes or more that stand earlier.

    A byte goes if it lies in a run of ``LENGTH`` bytes that also starts earlier: in a document with a
    smaller id, or further up in the same one. Runs may overlap, do not cross documents, and are looked
    for in the texts as they came in. Takes ``doc_id`` (a whole number) and ``text``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``n_bytes`` of the text in UTF-8, ``removed``
    (the spans of bytes cut out, in order, apart from each other) and ``kept`` (the bytes left, which may
    begin or end within a character). NULL is an empty text. Rows that agree in id and text are one
    document and do not repeat each other; different texts under one id are ordered by a hash; rows
    without an id come last. An empty table gives an empty result.

    Anchors lead equal passages to each other: a run of bytes is hashed where its hash is least in reach.
    Anchors in equal surroundings need no look at the text. The rest are dealt into shards by anchor,
    each with a suffix array of its own; an anchor with very many different surroundings is dealt into
    several, each pair of which is compared.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = _keyed(docs)
    marks = sift(text_anchors(keyed)).checkpoint()
    at, before, behind = F.shiftright("place", 14), F.shiftright("place", 7).bitwiseAND(127), F.col("place").bitwiseAND(127)
    covered = marks.where("covered").select("doc", "text_key", (at - before).cast("int").alias("start"),
                                            (at + GRAM + behind).cast("int").alias("end"))
    spans = covered.unionByName(compare(keyed, marks)).groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = keyed.join(spans, ["doc", "text_key"], "left").select("doc_id", "spans", "text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, edges = _bytes(batch.column(2))
        sizes, spans = np.diff(edges), batch.column(1)
        row = np.repeat(np.arange(len(sizes)), pc.list_value_length(spans).fill_null(0).to_numpy())
        # Laid end to end with a gap between texts, so that spans of two texts never touch.
        start, end = (x.to_numpy() + edges[row] + row for x in spans.flatten().flatten())
        order = np.argsort(start)
        row, start, end = row[order], start[order], np.maximum.accumulate(end[order])
        first = np.flatnonzero(np.append(True, start[1:] > end[:-1])[:len(start)])
        row, start, end = row[first], start[first], end[np.append(first[1:], len(end))[:len(first)] - 1]
        start, end = start - row, end - row
        change = np.zeros(len(data) + 1, dtype=np.int8)
        change[start] += 1
        change[end] -= 1
        left = data[np.cumsum(change[:-1], dtype=np.int8) == 0]
        gone = np.bincount(row, end - start, len(sizes)).astype(np.int64)
        removed = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(row, np.arange(len(sizes) + 1)).astype(np.int32)),
            pa.StructArray.from_arrays([pa.array((x - edges[row]).astype(np.int32)) for x in (start, end)], names=["start", "end"]))
        return pa.record_batch([batch.column(0), pa.array(sizes), removed, _binary(left, sizes - gone)],
                               names=["doc_id", "n_bytes", "removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(joined, "text", run, f"doc_id {kind}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
