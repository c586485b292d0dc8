"""Near-duplicate embeddings by product quantisation: inverted lists, table distances, exact rerank.

A bounded sample fits coarse centres and, for the residuals, small codebooks per
subspace.  Every vector is stored in the list of its nearest centre and asks the
lists on whose border it lies.  Inside a list, distances come from lookup tables
over the codes.  Each stored vector carries its own quantisation error, so by
the triangle inequality the table distance never rules out a true link; what is
left is reranked by the exact cosine.  Long lists are cut into blocks, and a
task returns counts and a spanning set of its links, never all pairs.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.operators.components import connected_components
from tidemark.session import cut_lineage, ship_library

SAMPLE_ROWS = 20_000      # vectors that fit the index, whatever the table's size
SUBSPACES, WORDS = 8, 64
BLOCK = 2_000             # vectors of one list handled by one task


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * x @ centres.T).argmin(1)


def _kmeans(x: np.ndarray, k: int, rng, rounds: int = 8) -> np.ndarray:
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        home = _nearest(x, centres)
        sums, n = np.zeros_like(centres), np.bincount(home, minlength=len(centres))
        np.add.at(sums, home, x)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


class Index:
    """Coarse centres and residual codebooks, fitted on unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int, radius: float):
        rng = np.random.default_rng(11)
        self.radius = radius
        self.centres = _kmeans(sample, lists, rng)
        rest = sample - self.centres[_nearest(sample, self.centres)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [_kmeans(rest[:, p], WORDS, rng) for p in self.parts]
        self.gaps = np.sqrt(((self.centres[:, None] - self.centres[None]) ** 2).sum(2))

    def encode(self, x: np.ndarray):
        """Home list, codes and quantisation error of each vector."""
        home = _nearest(x, self.centres)
        rest = x - self.centres[home]
        codes = np.stack([_nearest(rest[:, p], b) for p, b in zip(self.parts, self.books)], 1)
        near = np.concatenate([b[codes[:, m]] for m, b in enumerate(self.books)], 1)
        return home, codes.astype(np.uint8), np.sqrt(((rest - near) ** 2).sum(1))

    def probes(self, x: np.ndarray) -> list[np.ndarray]:
        """Lists to ask for each vector: a neighbour within ``radius`` can only lie in a list whose border is as near."""
        home = _nearest(x, self.centres)
        far = (self.centres ** 2).sum(1) - 2 * x @ self.centres.T
        border = (far - far[np.arange(len(x)), home][:, None]) / 2
        return [np.flatnonzero(row) for row in border <= self.radius * self.gaps[home] + 1e-9]

    def table_distances(self, x: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Asymmetric distances of whole vectors to coded ones of one list, by table lookup."""
        rest = x - self.centres[home]
        total = np.zeros((len(x), len(codes)))
        for m, (p, book) in enumerate(zip(self.parts, self.books)):
            table = ((rest[:, p][:, None] - book[None]) ** 2).sum(2)
            total += table[:, codes[:, m]]
        return np.sqrt(total)


def spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n - 1 and links a-b, the smallest node each is connected to."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _clean(vectors: DataFrame, dim: int) -> DataFrame:
    """Vectors of one length that may link: labelled, finite and not zero."""
    v = F.col("embedding")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(v) == dim) & ~bad & F.exists(v, lambda x: x != 0))


def _unit(column: pa.Array, dim: int) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    x = x / np.abs(x).max(1, keepdims=True)       # keeps squares of very small or large numbers in range
    return x / np.sqrt((x ** 2).sum(1, keepdims=True))


def _place(rows: DataFrame, index, dim: int) -> DataFrame:
    """Each vector once in its list (asks = false) and once per list that it asks (asks = true)."""
    def place(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _unit(batch.column("embedding"), dim)
            home = _nearest(x, index.value.centres)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("embedding"), pa.array(home, pa.int32()),
                 pa.array(index.value.probes(x), pa.list_(pa.int32()))], ["vec_id", "label", "embedding", "list", "probes"])

    return rows.select("vec_id", "label", "embedding").mapInArrow(
        place, f"vec_id long, label {rows.schema['label'].dataType.simpleString()}, embedding array<double>, list int, probes array<int>")


def _compare(pairs: DataFrame, index, dim: int, min_cosine: float) -> DataFrame:
    """Per task and asking vector: links found (n), and a node of its connected links (to)."""
    def compare(table: pa.Table) -> pa.Table:
        ids, asks = table.column("vec_id").to_numpy(), table.column("asks").to_numpy(zero_copy_only=False)
        x = _unit(table.column("embedding").combine_chunks(), dim)
        stored, asking = np.flatnonzero(~asks), np.flatnonzero(asks)
        if not len(stored) or not len(asking):
            return pa.table({"vec_id": ids[:0], "n": ids[:0], "to": ids[:0]})
        home = table.column("list")[0].as_py()
        _, codes, error = index.value.encode(x[stored])
        n, a, b = np.zeros(len(ids), np.int64), [], []
        for start in range(0, len(asking), 256):
            q = asking[start:start + 256]
            near = index.value.table_distances(x[q], home, codes) <= index.value.radius + error + 1e-6
            i, j = np.nonzero(near & (ids[q][:, None] != ids[stored][None]))
            for at in range(0, len(i), 50_000):
                qi, sj = q[i[at:at + 50_000]], stored[j[at:at + 50_000]]
                linked = np.einsum("ij,ij->i", x[qi], x[sj]) >= min_cosine
                np.add.at(n, qi[linked], 1)
                a.append(qi[linked])
                b.append(sj[linked])
        # both roles of a vector are one node
        _, node = np.unique(ids, return_inverse=True)
        first = np.full(node.max() + 1, -1)
        first[node[::-1]] = np.arange(len(ids))[::-1]
        low = spanning(node[np.concatenate([asking[:0], *a])], node[np.concatenate([asking[:0], *b])], len(first))
        moved = np.flatnonzero(low != np.arange(len(low)))
        hit = np.flatnonzero(n)
        return pa.table({"vec_id": np.concatenate([ids[hit], ids[first[moved]]]),
                         "n": np.concatenate([n[hit], np.zeros(len(moved), np.int64)]),
                         "to": np.concatenate([ids[hit], ids[first[low[moved]]]])})

    return pairs.groupBy("label", "list", "block", "ask_block").applyInArrow(compare, "vec_id long, n long, to long")


def _links(rows: DataFrame, dim: int, min_cosine: float, block: int) -> DataFrame | None:
    """Links among the vectors of one length, as ``_compare`` returns them; None if fewer than two may link."""
    usable = _clean(rows, dim)
    count = usable.count()
    if count < 2:
        return None
    sample = usable.orderBy(F.xxhash64("vec_id")).limit(max(1, min(SAMPLE_ROWS, 4_000_000 // dim))).select("embedding").toArrow()
    lists = max(1, min(1024, int(math.sqrt(count) / 2)))
    index = rows.sparkSession.sparkContext.broadcast(Index(_unit(sample.column(0).combine_chunks(), dim), lists, math.sqrt(max(0.0, 2 - 2 * min_cosine))))

    placed = cut_lineage(_place(usable, index, dim))
    stored = placed.drop("probes")
    asking = placed.withColumn("list", F.explode("probes")).drop("probes")
    blocks = stored.groupBy("label", "list").agg(F.ceil(F.count("*") / block).alias("blocks"))
    ask_blocks = asking.groupBy("label", "list").agg(F.ceil(F.count("*") / block).alias("ask_blocks"))
    shape = cut_lineage(blocks.join(ask_blocks, ["label", "list"]))       # one row per label and list
    spread = lambda df, own, n, other, m, asks: df.join(shape, ["label", "list"]).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(n))) \
        .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(m) - 1))).withColumn("asks", F.lit(asks)).drop("blocks", "ask_blocks")
    pairs = spread(stored, "block", "blocks", "ask_block", "ask_blocks", False).unionByName(
        spread(asking, "ask_block", "ask_blocks", "block", "blocks", True))
    return cut_lineage(_compare(pairs, index, dim, min_cosine))


def link_vectors(vectors: DataFrame, min_cosine: float = 0.98, block: int = BLOCK) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine`` and group what is linked.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of numbers) and
    ``label``.  Returns one row per vec_id: ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest vec_id reachable, itself included) and
    ``kept`` (vec_id = component_id).

    Links are confirmed in double precision.  Vectors of different lengths do not
    link; each length has an index of its own.  Vectors that are null, zero, or
    that hold a null or non-finite component link with nothing; neither do those
    with a null label.  Repeated rows of one
    vec_id count as one vector, the smallest row.  Rows without vec_id are left out.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding")) \
        .where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.*")
    rows = cut_lineage(rows)
    ids = rows.select("vec_id")
    lengths = rows.where("size(embedding) > 0").groupBy(F.size("embedding").alias("dim")).count().where("count > 1").orderBy("dim").collect()
    found = [part for r in lengths for part in [_links(rows, r["dim"], min_cosine, block)] if part is not None]
    if not found:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = reduce(DataFrame.union, found)

    links = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    parts = connected_components(found.where("vec_id <> to").select("vec_id", "to")).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return ids.join(links, "vec_id", "left").join(parts, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
