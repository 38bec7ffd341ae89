"""Quality of documents by logistic regression on hashed word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_texts
from tidemark.llm.byte_words import WITH_SIGNS, cut_words

SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
SAMPLE_PER_LABEL = 3000
SAMPLE_CHARS = 4096
EPOCHS = 12


def _slots(codes: np.ndarray) -> np.ndarray:
    """Spread feature codes over the weight table."""
    return (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows of all texts: each entry's slot and value, and the offset of each text's entries.

    Features are the words and pairs of neighbouring words, letters and runs of other signs apart; all
    pairs of a word with itself share one feature. A row's values are its counts, scaled to length 1.
    """
    words = cut_words(texts, WITH_SIGNS)
    codes = words.checksums().astype(np.uint64)
    first = words.runs(2)
    left, right = words.at[first], words.at[first + 1]
    pairs = np.where(left == right, np.uint64(5), codes[left] * np.uint64(31) + codes[right] + np.uint64(1))
    owner = np.repeat(np.arange(len(texts)), words.counts)
    keys = np.concatenate([owner * SLOTS + _slots(codes)[words.at], owner[first] * SLOTS + _slots(pairs)])
    keys, counts = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * SLOTS)
    row = keys >> SLOT_BITS
    length = np.sqrt(np.bincount(row, weights=counts.astype(float) ** 2, minlength=len(texts)))
    return keys & (SLOTS - 1), counts / length[row], offsets


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = EPOCHS, rate: float = 1.0, smooth: float = 1.0,
        l1: float = 0.1, l2: float = 0.01, seed: int = 5) -> np.ndarray:
    """Weights of all slots, and of the constant behind them, learned from texts labelled 0 or 1.

    Follow-the-regularised-leader: each text adds its gradient to ``total`` and ``squares``, from which
    the weights that are best for all texts so far follow slot by slot. Slots with little evidence
    (``total`` within ``l1``) keep weight 0.
    """
    slots, values, offsets = features(texts)
    total, squares = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        beyond = np.sign(total[at]) * np.maximum(np.abs(total[at]) - l1, 0)
        return -beyond / ((smooth + np.sqrt(squares[at])) / rate + l2)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in rng.permutation(len(labels)):
            own = slice(offsets[k], offsets[k + 1])
            at, x = np.append(slots[own], SLOTS), np.append(values[own], 1.0)
            now = weights(at)
            gradient = (_probability(x @ now) - labels[k]) * x
            more = squares[at] + gradient ** 2
            total[at] += gradient - (np.sqrt(more) - np.sqrt(squares[at])) / rate * now
            squares[at] = more
    return weights(slice(None)).astype(np.float32)


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def predict(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Probability of label 1 for each text: its sparse row times the weights."""
    slots, values, offsets = features(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return _probability(np.bincount(row, weights=values * weights[slots], minlength=len(texts)) + weights[-1])


def learn(docs: DataFrame, labels: DataFrame, usable: Column, per_label: int = SAMPLE_PER_LABEL,
          chars: int = SAMPLE_CHARS) -> np.ndarray:
    """Learn from a sample of the labelled documents for which ``usable``, a condition on ``doc_id``, holds.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other values are ignored). The sample is bounded,
    so that it fits the driver whatever the corpus holds: ``per_label`` documents of each label, picked
    by a hash of their ids, each with at most ``chars`` characters from a hashed place on. Without any
    labelled text all weights are 0.
    """
    known = labels.where(usable & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    picked = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id", F.lit("draw")), "doc_id").limit(per_label)
              for q in (0, 1)]
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.char_length("text") - chars, F.lit(0)) + 1).cast("int") + 1
    rows = (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(picked[0].union(picked[1])), "doc_id")  # at most 2 * per_label ids
            .groupBy("doc_id", "quality").agg(F.min(F.substring("text", start, F.lit(chars))).alias("run"))
            .orderBy("doc_id", "quality").toArrow())
    return fit(rows["run"].combine_chunks(), rows["quality"].to_numpy())


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Score every document's whole text.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``
    and ``score``, the probability of label 1. NULL texts and those without a word have no feature and
    get the score of the constant alone. Repeated rows each come back. The weights (1 MB) travel with
    the tasks.
    """
    rows = docs.select("doc_id", "text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column(0), pa.array(predict(weights, batch.column(1)))], names=["doc_id", "score"])

    return map_texts(rows, "text", run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
