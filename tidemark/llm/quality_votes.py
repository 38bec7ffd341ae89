"""Text quality from rules that vote or abstain, weighed by accuracies learned without labels.

Everything here is built of DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

WORD = r"[^ \t-\r]+"
WINDOW = 8
ROUNDS = 12
# A vote against a text names a defect and weighs more than one for it; no vote is certain.
MOST_FOR = 2.0
LEAST_RATIO, MOST_RATIO = 10.0, 100.0


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words that lie in a run of ``window`` words found at least twice in the array.

    Runs are compared by 64-bit hashes. Only texts with a repeated run sort them to find its places.
    """
    def places(ordered: Column) -> Column:
        def twice(x: Column, k: Column) -> Column:
            near = (x["h"] == F.get(ordered, k - 1)["h"]) | (x["h"] == F.get(ordered, k + 1)["h"])
            return F.when(near, x["at"])
        return F.array_sort(F.array_compact(F.transform(ordered, twice)))

    def covered(starts: Column) -> Column:
        nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, nothing, lambda seen, at: F.struct(
            (seen["n"] + at + window - F.greatest(at, seen["end"])).alias("n"), (at + window).alias("end")),
            lambda seen: seen["n"])

    def count(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(_let(ordered, places)))

    runs = F.transform(F.sequence(F.lit(1), F.size(words) - window + 1), lambda i: F.xxhash64(F.slice(words, i, window)))
    return F.when(F.size(words) <= window, 0).otherwise(_let(runs, count))


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts that the rules look at, one row per row of ``docs`` with ``doc_id`` and ``text``."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(f"({WORD})")).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    return split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", r"[ \t-\r]+", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).alias("upper"),
        F.length(F.regexp_replace("text", r"\P{L}+", "")).alias("letters"),
        F.size(F.array_distinct("words")).alias("distinct"),
        F.regexp_count("text", F.lit(r"[.!?:;…]['\"»”)]*(?=[ \t-\r]|$)")).alias("ends"),
    ).select("*", F.col("lines.all").cast("long").alias("n_lines"), F.col("lines.dup").cast("long").alias("n_dup_lines")).drop("lines")


def votes() -> dict[str, Column]:
    """Named rules over the counts: 1 for good text, -1 for bad, 0 to abstain."""
    words, chars = F.col("n_words"), F.greatest("word_chars", F.lit(1))

    def against(bad: Column) -> Column:
        return F.when((words == 0) | bad, -1).otherwise(0)

    def either(good: Column, bad: Column) -> Column:
        return F.when((words == 0) | bad, -1).when(good, 1).otherwise(0)

    return {
        "word_length": against((chars < 2 * words) | (chars > 14 * words)),
        "symbols": against(F.col("n_symbols") * 10 > words),
        "dense_symbols": against(F.col("n_symbols") * 10 > 3 * words),
        "repeated_lines": against(F.col("n_dup_lines") * 10 > F.col("n_lines") * 3),
        "repeated_runs": against(F.col("n_repeat_words") * 5 > words),
        "capitals": against(F.col("upper") * 10 > chars * 4),
        "letters": against(F.col("letters") * 100 < chars * 70),
        "vocabulary": either((words >= 40) & (F.col("distinct") * 4 >= words), (words >= 40) & (F.col("distinct") * 10 < words)),
        "sentences": either(F.col("ends") * 40 >= words, (words >= 60) & (F.col("ends") * 150 < words)),
    }


def _quality(ratios: dict[str, dict[int, float]], prior: float) -> Column:
    """Probability of good text given the votes, from how much likelier each vote is for good text."""
    total = F.lit(math.log(prior / (1 - prior)))
    for name, by_vote in ratios.items():
        total += F.element_at(F.array(*[F.lit(math.log(by_vote[v])) for v in (-1, 0, 1)]), F.col(name) + 2)
    return 1 / (1 + F.exp(-total))


def learn_accuracies(voted: DataFrame, names: list[str], rounds: int = ROUNDS) -> tuple[dict[str, dict[int, float]], float]:
    """Estimate how accurate each rule's two votes are, and the share of good texts, without labels.

    Expectation-maximisation: the current probabilities of good text tell how often a rule votes for
    or against good and bad texts, and these rates give new probabilities. Abstaining says nothing. All
    rows are counted by their combination of votes, of which there are at most three to the power of
    the number of rules; only one row of sums comes back to the driver a round. Returns, for each rule
    and vote, how many times likelier the vote is for good text than for bad.
    """
    patterns = voted.groupBy(*names).agg(F.count("*").alias("n")).coalesce(1).checkpoint()
    ratios, prior = {x: {1: 1.5, 0: 1.1, -1: 1 / 30} for x in names}, 0.8
    for _ in range(rounds):
        weighed = patterns.withColumn("good", F.col("n") * _quality(ratios, prior))
        row = weighed.agg(F.sum("n").alias("all"), F.sum("good").alias("good"), *[
            F.coalesce(F.sum(F.when(F.col(x) == v, F.col(c))), F.lit(0)).alias(f"{c}{v}{x}")
            for x in names for v in (1, 0, -1) for c in ("n", "good")]).first()
        if not row["all"]:
            break
        good, bad = row["good"] + 2, row["all"] - row["good"] + 2
        for x in names:
            rate = {v: ((row[f"good{v}{x}"] + 1) / good, (row[f"n{v}{x}"] - row[f"good{v}{x}"] + 1) / bad) for v in (1, 0, -1)}
            ratios[x] = {1: min(MOST_FOR, max(1.0, rate[1][0] / rate[1][1])),
                         0: min(MOST_FOR, max(1 / MOST_FOR, rate[0][0] / rate[0][1])),
                         -1: max(1 / MOST_RATIO, min(1 / LEAST_RATIO, rate[-1][0] / rate[-1][1]))}
        prior = min(0.95, max(0.05, row["good"] / row["all"]))
    return ratios, prior


def judge(docs: DataFrame, least_quality: float = 0.5) -> DataFrame:
    """Decide which documents are good text.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``,
    the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``,
    ``base_failed`` (under 20 words, or over 30% of the words in repeated runs), ``quality`` (the
    probability of good text given all rules' votes) and ``kept``: not failed, and ``quality`` at least
    ``least_quality``. NULL, empty and wordless texts have zero counts and fail. Repeated rows each come
    back and count in the estimates; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rules = votes()
    counted = text_counts(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        *[v.cast("int").alias(f"vote_{k}") for k, v in rules.items()]).checkpoint()
    names = [f"vote_{k}" for k in rules]
    ratios, prior = learn_accuracies(counted, names)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed).withColumn("quality", _quality(ratios, prior))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least_quality)).drop(*names))
