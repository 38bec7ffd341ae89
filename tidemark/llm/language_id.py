"""Language of documents from a linear-chain conditional random field over their words."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_texts

SAMPLE_PER_LANGUAGE = 300
SAMPLE_WORDS = 200
RUN_WORDS = 16
SEQUENCE_WORDS = 64
BUCKETS = 1 << 16
LEXICON_SHARE = 0.8
CACHED_WORDS = 150_000
BLOCK = 128
LONG_WORD = 24
UNDETERMINED = "und"


def _mix(values: np.ndarray, salt: int) -> np.ndarray:
    """Spread feature codes over the weight table."""
    x = (values + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48)).astype(np.int32)


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of each word as a ``words x features`` table, and which of them apply.

    Features are prefixes and suffixes of one to three characters, all runs of one to three
    characters, and the word itself; letter case is folded.
    """
    low = [w.lower() for w in words]
    wide = max(map(len, low)) + 4
    lengths = np.array([len(w) for w in low])
    chars = np.array([f"\x02{w}\x03" for w in low], dtype=f"U{wide}").view(np.uint32).reshape(len(low), wide)
    chars = chars.astype(np.uint64)
    one = chars[:, :-2]
    two = one * np.uint64(1_114_113) + chars[:, 1:-1]
    three = two * np.uint64(1_114_113) + chars[:, 2:]
    place = np.arange(wide - 2)
    columns, used = [], []
    for salt, grams, over in ((1, one, 1), (2, two, 0), (3, three, -1)):
        columns.append(_mix(grams, salt))
        used.append((place < lengths[:, None] + 1 + over - (salt == 1)) & (place >= (salt == 1)))
    # The first and last three characters again, as affixes with weights of their own.
    rows = np.arange(len(low))
    for k in (1, 2, 3):
        start = {1: one[:, 1], 2: two[:, 1], 3: three[:, 1]}[k]
        grams = {1: one, 2: two, 3: three}[k]
        end = grams[rows, np.maximum(lengths - k + 1, 0)]
        columns += [_mix(start, 10 + k)[:, None], _mix(end, 20 + k)[:, None]]
        used += [(lengths >= k)[:, None]] * 2
    powers = np.uint64(1_000_003) ** np.arange(wide, dtype=np.uint64)
    columns.append(_mix((chars * powers).sum(axis=1, dtype=np.uint64), 31)[:, None])
    used.append(np.ones((len(low), 1), dtype=bool))
    return np.hstack(columns), np.hstack(used)


def pieces(words: list[str]) -> list[str]:
    """The words, long ones cut into successive pieces, so that text without spaces is seen whole."""
    return [w[k:k + LONG_WORD] for w in words for k in range(0, len(w), LONG_WORD)]


def has_letter(word: str) -> bool:
    return word.isalpha() or any(map(str.isalpha, word))


@dataclass
class WordField:
    """A trained field: feature weights, transitions between languages, and a lexicon of telling words."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, int]
    lexicon_weight: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None
    lettered: np.ndarray | None = None

    def emissions(self, words: list[str]) -> np.ndarray:
        """Score of every language for each word; 0 for words without a letter."""
        out = np.empty((len(words), len(self.languages)))
        for a in range(0, len(words), 4096):
            part = words[a:a + 4096]
            features, used = word_features(part)
            out[a:a + 4096] = np.einsum("wfk,wf->wk", self.weights[features], used.astype(np.float32))
            entry = np.array([self.lexicon.get(w.lower(), -1) for w in part])
            hit = np.flatnonzero(entry >= 0)
            out[a + hit, entry[hit]] += self.lexicon_weight[entry[hit]]
        out[[not has_letter(w) for w in words]] = 0
        return out

    def forget(self) -> None:
        """Drop the words scored so far."""
        self.known, self.scores = {}, np.empty((0, len(self.languages)))
        self.lettered = np.empty(0, dtype=bool)

    def label(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language of each text and the share of its words' probability that it holds."""
        if self.scores is None or len(self.known) > CACHED_WORDS:
            self.forget()
        parts = [(t or "").split() for t in texts]
        fresh = set().union(*parts).difference(self.known)
        if any(len(w) > LONG_WORD for w in fresh):
            parts = [pieces(p) for p in parts]
            fresh = set().union(*parts).difference(self.known)
        fresh = list(fresh)
        if fresh:
            start = len(self.known)
            self.known.update(zip(fresh, range(start, start + len(fresh))))
            raw = self.emissions(fresh)
            self.scores = np.concatenate([self.scores, np.exp(np.maximum(raw - raw.max(axis=1, keepdims=True), -30))])
            self.lettered = np.concatenate([self.lettered, [has_letter(w) for w in fresh]])
        lengths = np.array([len(p) for p in parts], dtype=np.int64)
        find = self.known.__getitem__
        at = np.fromiter((find(w) for p in parts for w in p), dtype=np.int64, count=int(lengths.sum()))
        shares = np.zeros((len(texts), len(self.languages)))
        if len(at):
            marginal = posteriors(self.scores[at], lengths, np.exp(self.transitions)) * self.lettered[at][:, None]
            full = np.flatnonzero(lengths)
            shares[full] = np.add.reduceat(marginal, (np.cumsum(lengths) - lengths)[full], axis=0)
        total = shares.sum(axis=1)
        best = shares.argmax(axis=1)
        share = np.minimum(shares[np.arange(len(texts)), best] / np.maximum(total, 1e-300), 1.0)
        names = [self.languages[b] if t > 0 else UNDETERMINED for b, t in zip(best, total)]
        return names, np.where(total > 0, share, 0.0)


def posteriors(emission: np.ndarray, lengths: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Probability of each label at each word of many sequences laid end to end."""
    return forward_backward(emission, lengths, step)[1]


def forward_backward(emission: np.ndarray, lengths: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities at each word given the words up to it, and given its whole sequence.

    Sequences are cut into blocks of ``BLOCK`` words that are worked off side by side. A first pass
    gives each block's transfer matrix; these carry the forward and backward messages from block to
    block, and a second pass fills in the words. The result is exact and a text of any length takes
    the same few steps.
    """
    k = step.shape[0]
    count = -(-lengths // BLOCK)
    owner = np.repeat(np.arange(len(lengths)), count)
    first = np.cumsum(count) - count
    number = np.arange(len(owner)) - first[owner]
    start = (np.cumsum(lengths) - lengths)[owner] + number * BLOCK
    size = np.minimum(lengths[owner] - number * BLOCK, BLOCK)
    order = np.argsort(-size, kind="stable")  # at each step the blocks that go on come first
    start, size = start[order], size[order]
    live = np.searchsorted(-size, -np.arange(1, BLOCK + 1), side="right")
    step = step / step.sum()
    transfer = np.tile(np.eye(k), (len(order), 1, 1))
    for t in range(int(size[0])):
        n = live[t]
        new = (transfer[:n].reshape(-1, k) @ step).reshape(n, k, k) * emission[start[:n] + t][:, None, :]
        transfer[:n] = new / new.sum(axis=(1, 2), keepdims=True)
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    ahead, back = np.full((2, len(order), k), 1.0 / k)
    for b in range(1, int(count.max())):
        docs = np.flatnonzero(count > b)
        now, last = place[first[docs] + b], place[first[docs] + b - 1]
        x = np.einsum("ni,nij->nj", ahead[last], transfer[last])
        ahead[now] = x / x.sum(axis=1, keepdims=True)
        now, last = place[first[docs] + count[docs] - b - 1], place[first[docs] + count[docs] - b]
        x = np.einsum("nij,nj->ni", transfer[last], back[last])
        back[now] = x / x.sum(axis=1, keepdims=True)
    out = np.empty_like(emission)
    for t in range(int(size[0])):
        n = live[t]
        x = (ahead[:n] @ step) * emission[start[:n] + t]
        ahead[:n] = x / x.sum(axis=1, keepdims=True)
        out[start[:n] + t] = ahead[:n]
    forward = out.copy()
    for t in range(int(size[0]) - 1, -1, -1):
        n = live[t]
        at = start[:n] + t
        x = out[at] * back[:n]
        out[at] = x / x.sum(axis=1, keepdims=True)
        x = (emission[at] * back[:n]) @ step.T
        back[:n] = x / x.sum(axis=1, keepdims=True)
    return forward, out


def fit(texts: list[str], labels: list[str], rounds: int = 40, seed: int = 7) -> WordField:
    """Train a field on texts of known language.

    Code-switched training sequences are spliced from runs of up to ``RUN_WORDS`` words of texts in
    different languages, so that both the words' weights and the transitions between languages can
    be learned by raising the labels' probability under the field. The lexicon holds the words that
    occur at least three times and at least ``LEXICON_SHARE`` of the time in one language.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    code = {name: k for k, name in enumerate(languages)}
    runs: list[tuple[int, list[str]]] = []
    for text, label in zip(texts, labels):
        words = [w for w in pieces(text.split()) if has_letter(w)]
        at = 0
        while at < len(words):
            size = int(rng.integers(RUN_WORDS // 4, RUN_WORDS + 1))
            runs.append((code[label], words[at:at + size]))
            at += size
    if not runs:
        raise ValueError("no labelled text with a word to learn from")
    order = rng.permutation(len(runs))
    truth = np.concatenate([np.full(len(runs[r][1]), runs[r][0]) for r in order])
    tokens = [w for r in order for w in runs[r][1]]
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(tokens))}
    ids = np.array([vocabulary[w] for w in tokens])
    words, k = list(vocabulary), len(languages)

    seen: dict[str, np.ndarray] = {}
    for w, t in zip(tokens, truth.tolist()):
        seen.setdefault(w.lower(), np.zeros(k))[t] += 1
    # Weigh languages alike, however many words each of them has here.
    share = 1 / np.maximum(np.bincount(truth, minlength=k), 1)
    lexicon = {w: int((c * share).argmax()) for w, c in seen.items()
               if c.sum() >= 3 and (c * share).max() >= LEXICON_SHARE * (c * share).sum()}
    entry = np.array([lexicon.get(w.lower(), -1) for w in words])

    features, used = word_features(words)
    flat, rows = features[used], np.nonzero(used)[0]
    lengths = np.full(-(-len(ids) // SEQUENCE_WORDS), SEQUENCE_WORDS)
    lengths[-1] = len(ids) - SEQUENCE_WORDS * (len(lengths) - 1)
    inner = np.ones(len(ids), dtype=bool)
    inner[np.cumsum(lengths) - 1] = False
    inner = np.flatnonzero(inner)
    weight = share[truth] * len(truth) / k

    parameters = [np.zeros((BUCKETS, k)), np.zeros((k, k)), np.zeros(k)]
    speed = [np.full_like(p, 1e-8) for p in parameters]
    observed = np.zeros((k, k))
    np.add.at(observed, (truth[inner], truth[inner + 1]), 1)
    for _ in range(rounds):
        table, transitions, bonus = parameters
        scores = np.stack([np.bincount(rows, weights=table[flat, j], minlength=len(words)) for j in range(k)], axis=1)
        hit = np.flatnonzero(entry >= 0)
        scores[hit, entry[hit]] += bonus[entry[hit]]
        emission = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))[ids]
        step = np.exp(transitions)
        forward, marginal = forward_backward(emission, lengths, step)
        error = -marginal
        error[np.arange(len(ids)), truth] += 1
        error *= weight[:, None]
        by_word = np.stack([np.bincount(ids, weights=error[:, j], minlength=len(words)) for j in range(k)], axis=1)
        gradient = np.stack([np.bincount(flat, weights=by_word[rows, j], minlength=BUCKETS) for j in range(k)], axis=1)
        # Expected transitions: how a word's labels, given all words, came about from those before it.
        pair = forward[inner][:, :, None] * step
        pair *= (marginal[inner + 1] / pair.sum(axis=1))[:, None, :]
        own = np.array([by_word[entry == j, j].sum() for j in range(k)])
        steps = (gradient / len(ids) - 1e-6 * table, (observed - pair.sum(axis=0)) / len(ids), own / len(ids))
        for p, s, g in zip(parameters, speed, steps):
            s += g * g
            p += 0.3 * g / np.sqrt(s)
    return WordField(languages, parameters[0].astype(np.float32), parameters[1], lexicon, np.maximum(parameters[2], 0))


def learn(docs: DataFrame, usable: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> WordField | None:
    """Train on a sample of the labelled documents for which ``usable`` holds.

    Only ``text`` and ``lang`` are learned from. The sample is bounded, so that it fits the driver
    whatever the corpus holds: at most ``per_language`` documents of each language, picked by a hash
    of their ids, each with a run of ``SAMPLE_WORDS`` words from a hashed place. Returns None if no
    labelled document has a letter.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    # A margin of a third makes it unlikely that fewer than asked for are drawn.
    share = F.coalesce(*[F.when(F.col("lang") == name, F.lit(1.34 * per_language / n)) for name, n in sizes.items()])
    words = F.split("text", r"[ \t-\r]+")
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.size(words) - SAMPLE_WORDS, F.lit(0)) + 1).cast("int") + 1
    rows = labelled.where(draw < share).select(
        "lang", draw.alias("draw"), F.concat_ws(" ", F.slice(words, start, SAMPLE_WORDS)).alias("run")).collect()
    taken: dict[str, int] = {}
    texts, labels = [], []
    for r in sorted(rows, key=lambda r: (r["lang"], r["draw"], r["run"])):
        taken[r["lang"]] = taken.get(r["lang"], 0) + 1
        if taken[r["lang"]] <= per_language and has_letter(r["run"]):
            texts.append(r["run"])
            labels.append(r["lang"])
    return fit(texts, labels) if texts else None


def _labelled(model: WordField | None, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    if model is None:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    return model.label(texts.to_pylist())


def identify(docs: DataFrame, model: WordField | None) -> DataFrame:
    """Predict every document's language from its whole text.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``lang_pred`` and ``score``, the language's share (0 to 1) of the words with letters
    by the field's probabilities. A NULL text, or one without a letter, is ``und`` with score 0, and so
    is every text if there was nothing to learn from (``model`` None). Repeated rows each come back.
    """
    rows = docs.select("doc_id", "text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, scores = _labelled(model, batch.column(1))
        return pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                               names=["doc_id", "lang_pred", "score"])

    return map_texts(rows, "text", run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double",
                     done=None if model is None else model.forget)


def keep_identified(docs: DataFrame, model: WordField | None, least_score: float = 0.4) -> DataFrame:
    """The documents, with all their columns, whose text has a language that holds ``least_score`` of it."""
    at = docs.columns.index("text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, scores = _labelled(model, batch.column(at))
        return batch.filter(pa.array((np.array(names) != UNDETERMINED) & (scores >= least_score)))

    return map_texts(docs, "text", run, docs.schema, done=None if model is None else model.forget)
