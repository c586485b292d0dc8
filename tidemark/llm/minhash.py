"""Near-duplicate texts: MinHash banding, signature and exact verification, connected components.

1. One pass turns each text into its set of word shingles, many universal hash
   minima of the set, and one key per band of minima.  Texts with equal sets
   are folded into one representative.
2. Representatives that share a band key belong to one candidate group; each
   bucket adds one link per member (to its smallest member), never all pairs.
3. Candidate groups are verified on full shingle sets inside bounded tasks: a
   breadth-first walk compares each reached text only with the texts not yet
   reached, first by signature, then exactly.  It emits a spanning set of the
   true links.  A group too large for a task is dealt into blocks that share a
   few hubs; texts left outside the group's main component are then compared
   with every block, so no link between components is lost.
4. Components of the true links are the near-duplicate groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tidemark.operators.components import connected_components
from tidemark.llm.words import WordHashes, mix, shingle_set, split_words
from tidemark.session import cut_lineage, ship_library

MINIMA = 400        # universal hash functions per signature
MISS = 2e-4         # accepted chance that a pair right at the threshold shares no band
BLOCK = 1_000       # texts verified together in one task
HUBS = 8            # texts of an oversized group that every block of it receives


def band_rows(min_percent: int) -> int:
    """Largest band height whose bands still catch a pair at the threshold (but for ``MISS``)."""
    s = min_percent / 100
    fits = [r for r in range(1, 33) if (1 - s ** r) ** (MINIMA // r) <= MISS]
    return max(fits, default=1)


def hash_functions() -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and offsets of the universal hashes x -> a * x + b mod 2^32."""
    rng = np.random.default_rng(20240506)
    return (rng.integers(0, 2**31, MINIMA, np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 2**32, MINIMA, np.uint32))


def signature(shingles: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimum of every universal hash over the set, in slices that bound memory for long texts."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(MINIMA, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(x), 256):
        np.minimum(low, (a[:, None] * x[None, start:start + 256] + b[:, None]).min(axis=1), out=low)
    return low


def band_keys(sig: np.ndarray, rows: int) -> np.ndarray:
    bands = len(sig) // rows
    parts = sig[:bands * rows].reshape(bands, rows).astype(np.uint64)
    keys = mix(np.arange(1, bands + 1, dtype=np.uint64))
    for k in range(rows):
        keys = mix(keys + parts[:, k])
    return keys.view(np.int64)


def _sketches(docs: DataFrame, n: int, rows: int) -> DataFrame:
    """doc_id, row, n_shingles, two 64-bit set fingerprints, band keys."""
    def sketch(batches):
        a, b = hash_functions()
        cache = WordHashes()
        for batch in batches:
            size, one, two, bands = [], [], [], []
            for text in batch.column("text"):
                keys = shingle_set(cache.of(split_words(text.as_py())), n)
                size.append(len(keys))
                one.append(int(keys.sum(dtype=np.uint64).astype(np.int64)) if len(keys) else None)
                two.append(int(mix(keys).sum(dtype=np.uint64).astype(np.int64)) if len(keys) else None)
                bands.append(band_keys(signature(keys, a, b), rows) if len(keys) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(size, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "row", "n_shingles", "set1", "set2", "bands"])

    return docs.mapInArrow(sketch, "doc_id long, row long, n_shingles long, set1 long, set2 long, bands array<long>")


def _sets(docs: DataFrame, n: int) -> DataFrame:
    """Full shingle set and one-byte signature of each candidate text, other columns kept."""
    keep = [c for c in docs.columns if c != "text"]

    def build(batches):
        a, b = hash_functions()
        cache = WordHashes()
        for batch in batches:
            sets, sigs = [], []
            for text in batch.column("text"):
                keys = shingle_set(cache.of(split_words(text.as_py())), n)
                sets.append(keys.tobytes())
                sigs.append(signature(keys, a, b).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [pa.array(sets), pa.array(sigs)],
                                             keep + ["shingles", "sig"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.select(keep).schema)
    return docs.mapInArrow(build, f"{fields}, shingles binary, sig binary")


class _Texts:
    """Shingle sets of the texts in one task, laid end to end."""

    def __init__(self, shingles, sigs):
        self.size = np.array([len(s) // 8 for s in shingles], np.int64)
        self.start = np.concatenate([[0], np.cumsum(self.size)])
        self.keys = np.frombuffer(b"".join(shingles), np.uint64)
        self.sig = np.frombuffer(b"".join(sigs), np.uint8).reshape(len(sigs), MINIMA)

    def alike(self, i: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Those of ``others`` whose set is similar enough to that of text ``i``, judged on full sets."""
        s = percent / 100
        sizes = self.size[others]
        others = others[(sizes * 100 >= percent * self.size[i]) & (self.size[i] * 100 >= percent * sizes)]
        # five standard deviations below the threshold: practically no true link fails this
        floor = s - 5 * math.sqrt(s * (1 - s) / MINIMA)
        others = others[(self.sig[others] == self.sig[i]).mean(axis=1) >= floor]
        if not len(others):
            return others
        own = self.keys[self.start[i]:self.start[i + 1]]
        theirs = np.concatenate([self.keys[self.start[j]:self.start[j + 1]] for j in others])
        found = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        sizes = self.size[others]
        common = np.add.reduceat(found.astype(np.int64), np.concatenate([[0], np.cumsum(sizes)[:-1]]))
        return others[common * 100 >= percent * (sizes + self.size[i] - common)]


def _walk(texts: _Texts, members: np.ndarray, percent: int):
    """Spanning links of the true link graph on ``members``: each reached text meets only unreached ones."""
    left = members
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            near = texts.alike(i, left, percent)
            if len(near):
                yield from ((i, j) for j in near)
                left = np.setdiff1d(left, near, assume_unique=True)
                queue.extend(near)


def _verify_units(sets: DataFrame, percent: int) -> DataFrame:
    """True spanning links inside each (unit, grp)."""
    def verify(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        groups = table.column("grp").to_numpy()
        texts = _Texts(table.column("shingles").to_pylist(), table.column("sig").to_pylist())
        order = np.argsort(groups, kind="stable")
        links = [link for members in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1)
                 for link in _walk(texts, members, percent)]
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[ends[:, 0]], "b": ids[ends[:, 1]]})

    return sets.groupBy("unit").applyInArrow(verify, "a long, b long")


def _verify_outsiders(sets: DataFrame, percent: int) -> DataFrame:
    """Links of outside texts with a block: one for each component of the block that a text reaches."""
    def verify(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        parts = table.column("component").to_numpy()
        asks = table.column("asks").to_numpy(zero_copy_only=False)
        texts = _Texts(table.column("shingles").to_pylist(), table.column("sig").to_pylist())
        block = np.flatnonzero(~asks)
        a, b = [], []
        for i in np.flatnonzero(asks):
            near = texts.alike(i, block[parts[block] != parts[i]], percent)
            near = near[np.unique(parts[near], return_index=True)[1]]
            a.extend([ids[i]] * len(near))
            b.extend(ids[near])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return sets.groupBy("grp", "block", "ask_block").applyInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, block: int = BLOCK) -> DataFrame:
    """Group texts whose word-shingle sets have a Jaccard similarity of ``min_percent`` / 100 or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct
    shingles of the whole text), ``component_id`` (smallest doc_id reachable
    over links, itself included) and ``kept`` (doc_id = component_id).

    A text with fewer words than a shingle counts as one shingle.  Null, empty
    and blank texts have none and link with nothing.  Rows that share a doc_id
    are compared each by its own text.  A row without doc_id links with nothing:
    its component_id is null and it is kept.
    """
    ship_library(docs.sparkSession)
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn(
        "row", F.xxhash64("doc_id", "text"))
    sketches = cut_lineage(_sketches(slim, shingle_words, band_rows(min_percent)))
    usable = sketches.where("n_shingles > 0 and doc_id is not null")

    # texts with equal sets: one representative row each
    equal = usable.groupBy("set1", "set2", "n_shingles").agg(F.min("doc_id").alias("first"), F.min("row").alias("rep"), F.min_by("bands", "row").alias("bands"))
    reps = cut_lineage(equal)
    bands = reps.select("rep", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1").select("band", "hub")
    groups = connected_components(bands.join(hubs, "band").where("rep <> hub").select("hub", "rep"))

    rows = slim.select(F.col("row").alias("doc_id"), "text")
    links = _true_links(rows, cut_lineage(groups.withColumnsRenamed({"node": "doc_id", "component": "grp"})),
                        shingle_words, min_percent, block)
    found = connected_components(links)
    linked = reps.select("set1", "set2", "n_shingles", "first", "rep").join(found.withColumnRenamed("node", "rep"), "rep", "left")
    names = linked.where("component is not null").groupBy("component").agg(F.min("first").alias("name"))
    parts = linked.join(names, "component", "left").select("set1", "set2", "n_shingles", F.coalesce("name", "first").alias("component"))
    out = sketches.select("doc_id", "n_shingles", "set1", "set2").join(parts, ["set1", "set2", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _true_links(docs: DataFrame, members: DataFrame, n: int, percent: int, block: int) -> DataFrame:
    """Links that connect exactly what the true links connect, for texts with a candidate group."""
    sizes = members.groupBy("grp").agg(F.count("*").alias("size"))
    total = members.count()
    units = max(1, math.ceil(total / block))
    placed = members.join(sizes, "grp").withColumn("blocks", F.ceil(F.col("size") / block)).withColumn(
        "block", F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).otherwise(F.lit(0)))
    # repeated rows of one doc_id: the text that sorts first stands for it
    texts = docs.join(placed, "doc_id").groupBy("doc_id", "grp", "blocks", "block").agg(F.min("text").alias("text"))
    sets = cut_lineage(_sets(texts, n))

    large = sets.where("blocks > 1")
    rank = F.row_number().over(Window.partitionBy("grp").orderBy("doc_id"))
    hubs = large.select("grp", "doc_id").withColumn("rank", rank).where(F.col("rank") <= HUBS).select("grp", "doc_id")
    spread = large.join(hubs, ["grp", "doc_id"]).withColumn("at", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .where("at <> block").withColumn("block", F.col("at")).drop("at")
    unit = F.when(F.col("blocks") > 1, F.struct("grp", "block")).otherwise(
        F.struct(F.lit(-1).cast("long").alias("grp"), F.pmod(F.xxhash64("grp"), F.lit(units)).alias("block")))
    links = cut_lineage(_verify_units(sets.unionByName(spread).withColumn("unit", F.xxhash64(unit)), percent))
    if large.isEmpty():
        return links

    # texts outside the main component of an oversized group meet every block of it
    parts = connected_components(links)
    known = cut_lineage(large.select("doc_id", "grp", "blocks", "block").join(
        parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")))
    main = known.groupBy("grp", "component").count().groupBy("grp").agg(F.max_by("component", "count").alias("main"))
    outside = known.join(main, "grp").where("component <> main").select("doc_id", "grp")
    asks = outside.groupBy("grp").agg(F.ceil(F.count("*") / block).alias("ask_blocks"))
    full = large.join(known.select("doc_id", "component"), "doc_id").join(asks, "grp")
    data = full.withColumn("ask_block", F.explode(F.sequence(F.lit(0), F.col("ask_blocks") - 1))).withColumn("asks", F.lit(False))
    queries = full.join(outside.select("doc_id"), "doc_id", "left_semi") \
        .withColumn("ask_block", F.pmod(F.xxhash64("doc_id"), F.col("ask_blocks"))) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("asks", F.lit(True))
    return links.union(_verify_outsiders(data.unionByName(queries), percent))
