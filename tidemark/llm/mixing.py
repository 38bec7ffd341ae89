"""Mixing sources: how many words of each document enter a corpus with given source weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_EPOCHS = 3
RANGES = 1024
SEED = 17


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give sources, in order of their names with NULL last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Share the size of all sources by ``weight``, at most ``max_epochs`` times a source's own size.

    ``sources`` has one row per source with ``source_size`` and ``weight``; adds ``target``. What a
    full source cannot take goes to the others by weight. In order of the size they can take per
    weight, sources fill up first to last, so the share per weight of those that stay open follows
    from running sums and no repeated passes are needed.
    """
    full = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    share = ((F.sum("source_size").over(every) - F.coalesce(F.sum(full).over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    rated = sources.withColumn("__share", share).withColumn("__open", F.col("__share") * F.col("weight") <= full)
    # The first source that does not fill up sets the share of all that come after it.
    level = F.min(F.when(F.col("__open"), F.struct(full / F.col("weight"), "__share"))).over(every)
    return (rated.withColumn("__level", level["__share"])
            .withColumn("target", F.least(full, F.coalesce(F.col("__level") * F.col("weight"), full)))
            .drop("__share", "__open", "__level"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Choose the words each document gives to a mix of its sources.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored. Every source is put in the
    order of a random key hashed from ``doc_id`` and taken from the start, as many whole times as its
    target holds and then up to the exact word at which the target is reached. Returns one row per
    input row: ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``epochs`` (whole passes),
    ``extra`` (words of one more, partial pass) and ``taken`` (all words, repeats counted).

    The keys are uniform, so fixed ranges of them split a source of any size evenly: sums per range
    are added up first, then each range counts on from its own start. Only ids and counts are
    shuffled. A NULL source is a source; a NULL or empty text has size 0 and gives nothing. Repeated
    rows are separate documents that share a key: the order among them has no effect on sums. An
    empty table gives an empty result.
    """
    key = F.xxhash64("doc_id", F.lit(seed))
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key")) \
        .withColumn("range", F.shiftrightunsigned("key", 64 - (RANGES - 1).bit_length()).cast("int"))
    rows = rows.withColumn("named", F.col("source").isNotNull()).withColumn("source", F.coalesce("source", F.lit("")))
    sums = rows.groupBy("named", "source", "range").agg(F.sum("size").alias("range_size"))
    plain = F.when(F.col("named"), F.col("source"))
    sources = sums.groupBy("named", "source").agg(F.sum("range_size").alias("source_size")) \
        .select("named", F.col("source").alias("name"), plain.alias("source"), "source_size")
    targets = source_targets(cycled_weights(sources, weights), max_epochs) \
        .select("named", F.col("name").alias("source"), "source_size", "target")
    running = Window.partitionBy("named", "source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("named", "source", "range", F.coalesce(F.sum("range_size").over(running), F.lit(0)).alias("start")) \
        .join(targets, ["named", "source"])
    inside = Window.partitionBy("named", "source", "range").orderBy("key", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))) \
        .join(starts, ["named", "source", "range"])
    goal = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0).cast("long")
    rest = goal - F.col("epochs") * F.col("source_size") - F.col("start") - F.col("inside")
    return (placed.withColumn("epochs", epochs)
            .withColumn("extra", F.greatest(F.lit(0), F.least("size", rest)))
            .select("doc_id", "size", "source_size", "target", "epochs", "extra",
                    (F.col("epochs") * F.col("size") + F.col("extra")).alias("taken")))


def apply_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: each document as often as ``mix`` takes it, with all its columns.

    A document on which a source's budget ends comes once more with the words that still fit, up to
    the last of them. Documents of which nothing is taken, such as empty ones, are left out. The
    decisions are joined by id and size, so texts that share an id keep their own.
    """
    taken = mix(docs, weights, max_epochs, seed).where("taken > 0").groupBy("doc_id", "size") \
        .agg(F.sort_array(F.collect_list(F.struct("epochs", "extra")), asc=False).alias("shares"))
    one = taken.select(F.col("doc_id").alias("__id"), F.col("size").alias("__size"), F.col("shares")[0].alias("__share"))
    chosen = docs.withColumn("__own", word_count(F.col("text"))) \
        .join(one, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__own") == F.col("__size")))
    whole = F.array_repeat(F.col("__own"), F.col("__share.epochs").cast("int"))
    part = F.when(F.col("__share.extra") > 0, F.array("__share.extra")).otherwise(F.array().cast("array<bigint>"))
    words = F.regexp_extract_all("text", F.lit("([ \\t-\\r]*[^ \\t-\\r]+)"))
    cut = F.array_join(F.slice(words, 1, F.col("__words").cast("int")), "")
    return (chosen.withColumn("__words", F.explode(F.concat(whole, part)))
            .withColumn("text", F.when(F.col("__words") < F.col("__own"), cut).otherwise(F.col("text")))
            .select(*docs.columns))
