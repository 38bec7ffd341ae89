"""Near-duplicate embeddings by hashing random projections to points of the E8 lattice."""

from __future__ import annotations

from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.buckets import block_pairs, blocks, bucket_blocks, spanning_links
from tidemark.operators.components import connected_components
from tidemark.session import ensure_checkpoint_dir

LEAST_COSINE = 0.9
TABLES = 12
CELL = 2.24
SEED = 11


def _nearest_d8(x: np.ndarray) -> np.ndarray:
    """Closest points with whole coordinates of even sum."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Closest points of the E8 lattice: coordinates all whole or all halves, with an even sum."""
    whole, half = _nearest_d8(x), _nearest_d8(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


@lru_cache(maxsize=1)
def shortest_e8() -> np.ndarray:
    """The 240 shortest vectors, which lead from a lattice point to its neighbours."""
    halves = [v for v in product((-0.5, 0.5), repeat=8) if sum(v) % 2 == 0]
    pairs = [np.eye(8)[i] * a + np.eye(8)[j] * b for i in range(8) for j in range(i) for a in (-1, 1) for b in (-1, 1)]
    return np.array([*halves, *pairs])


@lru_cache(maxsize=8)
def _projections(size: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([SEED, size])
    axes = rng.normal(size=(tables, 2, size, 8))
    return axes, rng.random((tables, 2, 8))


def cells(unit: np.ndarray, tables: int = TABLES, cell: float = CELL) -> np.ndarray:
    """Buckets of unit vectors, ``vectors x tables x 3``.

    In each table two random projections to eight dimensions are decoded to lattice points, which
    together name the home cell. The other two buckets replace one of the points by its neighbour
    nearest to the vector, so that vectors on both sides of a cell's border meet. How far apart two
    vectors are projected depends on their cosine alone, so one cell size serves vectors of any size.
    """
    axes, shifts = _projections(unit.shape[1], tables)
    salt = np.random.default_rng(SEED).integers(1, 1 << 62, size=(2, 8), dtype=np.int64) | 1
    out = np.empty((len(unit), tables, 3), dtype=np.int64)
    for t in range(tables):
        codes = []
        for p in range(2):
            x = unit @ axes[t, p] / cell + shifts[t, p]
            home = nearest_e8(x)
            next_ = home + shortest_e8()[((x - home) @ shortest_e8().T).argmax(axis=1)]
            codes.append([((2 * y).astype(np.int64) * salt[p]).sum(axis=1) for y in (home, next_)])
        (a, a2), (b, b2) = codes
        for k, code in enumerate((a + b, a2 + b, a + b2)):
            out[:, t, k] = (code ^ (code >> 31)) * np.int64(0x2545F4914F6CDD1D) + t
    return out


def _vectors(table: pa.Table, column: str) -> np.ndarray:
    """Unit vectors of a list column in double precision; shorter ones are filled up with zeros."""
    lists = table[column].combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy()
    rows = np.zeros((len(sizes), int(sizes.max())))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of very large and small numbers finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucketed(vectors: DataFrame, tables: int = TABLES, cell: float = CELL) -> DataFrame:
    """``(bucket, size, node, embedding, keys)``: each vector under all its buckets."""
    kind = vectors.schema["embedding"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            for size in np.unique(sizes):  # vectors of different sizes never meet
                part = pa.Table.from_batches([batch.filter(pa.array(sizes == size))])
                for piece in part.to_batches(max_chunksize=2000):
                    keys = cells(_vectors(pa.Table.from_batches([piece]), "embedding"), tables, cell).reshape(piece.num_rows, -1)
                    yield pa.record_batch([*piece.columns, pa.array(list(keys), pa.list_(pa.int64()))],
                                          names=["node", "size", "copies", "embedding", "keys"])

    coded = vectors.select("node", "size", "copies", "embedding") \
        .mapInArrow(run, f"node long, size int, copies long, embedding {kind}, keys array<long>")
    return coded.withColumn("bucket", F.explode(F.array_distinct("keys")))


def vector_links(vectors: DataFrame, least_cosine: float = LEAST_COSINE, tables: int = TABLES, cell: float = CELL) -> DataFrame:
    """Compare the vectors of each bucket: ``(a, b, links)``.

    Rows with ``b`` are links of a spanning set; rows without give how many vectors, copies included,
    ``a`` is linked with in one bucket. A pair that shares several buckets is counted only in the
    least of them. Neither grows with the number of pairs.
    """
    bucket = ["size", "bucket"]

    def run(batches):
        for table, starts in blocks(batches, bucket):
            unit, own, copies = _vectors(table, "embedding"), table["node"].to_numpy(), table["copies"].to_numpy()
            keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(len(own), -1, 3)
            at = table["bucket"].to_numpy()
            counts = np.zeros(len(own), dtype=np.int64)
            pairs = []
            for i, j in block_pairs(table, starts, lambda i, j: np.einsum("nd,nd->n", unit[i], unit[j]) >= least_cosine):
                pairs.append((i, j))
                shared = np.where((keys[i][:, :, :, None] == keys[j][:, :, None, :]).any(axis=3), keys[i], np.iinfo(np.int64).max)
                once = shared.reshape(len(i), -1).min(axis=1) == at[i]
                np.add.at(counts, i[once], copies[j[once]])
                np.add.at(counts, j[once], copies[i[once]])
            if pairs:
                i, j = spanning_links(len(own), pairs)
                some = np.flatnonzero(counts)
                yield pa.record_batch([pa.array(np.concatenate([own[i], own[some]])),
                                       pa.array(np.concatenate([own[j], own[some]]), mask=np.arange(len(i) + len(some)) >= len(i)),
                                       pa.array(np.concatenate([np.zeros(len(i), dtype=np.int64), counts[some]]))],
                                      names=["a", "b", "links"])

    return bucket_blocks(bucketed(vectors, tables, cell), bucket, "node").mapInArrow(run, "a long, b long, links long")


def near_duplicate_vectors(rows: DataFrame, least_cosine: float = LEAST_COSINE, tables: int = TABLES, cell: float = CELL) -> DataFrame:
    """Link embeddings whose cosine is at least ``least_cosine``, and group what is linked.

    Takes ``vec_id`` and ``embedding`` (array of float or double); other columns are ignored. Returns one
    row per input row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest ``vec_id`` reachable, itself included) and ``kept`` (whether that is its own). Equal vectors
    are compared once and link with each other. NULL, empty and zero vectors, and vectors with a NULL or
    non-finite component, link with nothing, nor do vectors of different sizes. A row with a NULL
    ``vec_id`` takes part, but is never kept. An empty table gives an empty result.

    Every link that is reported has been checked in double precision. Which pairs are compared is up to
    the lattice: with the default tables, of pairs at a cosine of exactly 0.9 over 98% meet in a bucket,
    and practically all above 0.92.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    base = rows.select("vec_id", F.when(usable, F.xxhash64("embedding")).alias("node"), F.when(usable, F.col("embedding")).alias("embedding"))
    vectors = base.where("node IS NOT NULL").groupBy("node").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")) \
        .withColumn("size", F.size("embedding"))
    found = vector_links(vectors, least_cosine, tables, cell).checkpoint()
    groups = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    counts = found.where("b IS NULL").groupBy("a").agg(F.sum("links").alias("links"))
    named = vectors.select("node", "copies", "first_id").join(groups, "node", "left") \
        .join(counts.withColumnRenamed("a", "node"), "node", "left") \
        .select("node", "copies", "first_id", "links", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(least, "component").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "component_id")
    return base.select("vec_id", "node").join(labels, "node", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
