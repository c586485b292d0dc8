"""Byte-balanced shards by a k-d tree over document metadata.

A node that should hold several shards is split along its widest metadata
dimension, at the weighted position that gives each side its share of bytes.
The position is found with histograms computed on the cluster: each pass counts
bytes in 32,768 buckets of every open node and zooms into the bucket that holds
the cut, until that holds a single row.  Only one row per node reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

from tidemark.operators.ranking import positions
from tidemark.session import cut_lineage

BUCKETS = 1 << 15
SLOT_ROWS = 50_000      # rows numbered by one task
BROADCAST_VALUES = 50_000   # distinct texts of a dimension sent to every task; more are joined by shuffle
_TIE_BITS = 30


def position(name: str) -> Column:
    """A column of numbers as doubles; null and NaN count as 0."""
    value = F.col(name).cast("double")
    return F.when(value.isNull() | F.isnan(value), F.lit(0.0)).otherwise(value)


def with_ranks(docs: DataFrame, dimensions: list[str]) -> tuple[DataFrame, list[str]]:
    """Add the rank of each text dimension's value among its distinct values, null first; also the columns to split by."""
    names = []
    for i, d in enumerate(dimensions):
        if not isinstance(docs.schema[d].dataType, T.StringType):
            names.append(d)
            continue
        value, rank = f"_value{i}", f"_rank{i}"
        ranks = cut_lineage(positions(docs.select(F.col(d).alias(value)).where(F.col(value).isNotNull()).distinct(), [F.col(value)], rank))
        small = ranks.count() <= BROADCAST_VALUES
        docs = docs.join(F.broadcast(ranks) if small else ranks, F.col(d) == F.col(value), "left").drop(value)
        names.append(rank)
    return docs, names


def _cuts(rows: DataFrame, nodes: list[dict]) -> dict[int, int]:
    """For each node the key below which rows go left, so that the left side gets nearest its share of bytes."""
    spark = rows.sparkSession
    open_ = {n["node"]: {"node": n["node"], "lo": 0, "width": (1 << 2 * _TIE_BITS) // BUCKETS, "before": 0, "want": n["want"]} for n in nodes}
    cuts: dict[int, int] = {}
    while open_:
        bounds = spark.createDataFrame([tuple(o.values()) for o in open_.values()], "node long, lo long, width long, before long, want long")
        near = rows.join(F.broadcast(bounds), "node").where(f"key >= lo and key - lo < width * {BUCKETS}")
        bins = near.groupBy("node", "lo", "width", "before", "want", F.floor((F.col("key") - F.col("lo")) / F.col("width")).alias("bin")) \
            .agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), F.min("key").alias("first"))
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("bin")) + F.col("before")
        cut = bins.withColumn("upto", upto).where("upto >= want").groupBy("node").agg(
            F.min(F.struct("bin", "upto", "bytes", "n", "first")).alias("c")).select("node", "c.*")
        for r in cut.collect():
            o = open_[r["node"]]
            start = o["lo"] + r["bin"] * o["width"]
            if r["n"] == 1 or o["width"] == 1:     # one row, or rows no key tells apart: cut on the nearer side
                after = r["upto"] - o["want"] < o["want"] - (r["upto"] - r["bytes"])
                cuts[r["node"]] = r["first"] + (1 if after else 0)
                del open_[r["node"]]
            else:
                open_[r["node"]] = o | {"lo": start, "width": max(1, o["width"] // BUCKETS), "before": r["upto"] - r["bytes"]}
    return cuts


def kd_shards(docs: DataFrame, dimensions: list[str], shards: int | None = None, target_bytes: int | None = None,
              id_col: str = "doc_id", size_col: str = "size") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within a shard) to every row.

    Give the number of ``shards``, or the ``target_bytes`` of one.  ``size_col``
    holds a row's bytes (null counts as 0).  Rows with equal metadata are told
    apart by a hash of the id, so one hot value is split like any other range.
    Repeated rows are all placed; a null id is allowed.  An empty table stays
    empty.  A row larger than a shard's share makes its shard that much larger.
    """
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    total = docs.agg(F.sum(size)).first()[0] or 0
    shards = shards or max(1, math.ceil(total / target_bytes))
    columns = docs.columns
    docs, dimensions = with_ranks(docs, dimensions)
    ranges = docs.agg(*[f(position(d)).alias(f"{n}{i}") for i, d in enumerate(dimensions)
                        for n, f in (("lo", F.min), ("hi", F.max))]).first()
    steps = (1 << _TIE_BITS) - 1
    tie = F.pmod(F.xxhash64(id_col, size_col), F.lit(1 << _TIE_BITS))
    scaled = [F.floor((position(d) - (ranges[f"lo{i}"] or 0.0)) / ((ranges[f"hi{i}"] or 0.0) - (ranges[f"lo{i}"] or 0.0) or 1.0) * steps)
              .cast("long").alias(f"d{i}") for i, d in enumerate(dimensions)]
    dims = [f"d{i}" for i in range(len(dimensions))]
    state = cut_lineage(docs.select("*", F.lit(0).cast("long").alias("node"), size.alias("_bytes"), tie.alias("_tie"), *scaled)
                        .select(F.struct(*columns).alias("row"), "node", F.col("_bytes").alias("size"), F.col("_tie").alias("tie"), *dims))
    spark, leaves = docs.sparkSession, {0: (0, shards)}      # node: first shard, number of shards
    while any(n > 1 for _, n in leaves.values()):
        widths = state.groupBy("node").agg(F.sum("size").alias("bytes"), *[(F.max(d) - F.min(d)).alias(d) for d in dims])
        nodes = []
        for r in widths.collect():
            first, count = leaves[r["node"]]
            if count > 1:
                widest = max(range(len(dims)), key=lambda i: r[dims[i]], default=-1)
                nodes.append({"node": r["node"], "dim": widest, "want": r["bytes"] * (count // 2) // count, "left": count // 2})
        if not nodes:
            break
        chosen = spark.createDataFrame([(n["node"], n["dim"]) for n in nodes], "node long, dim int")
        value = F.coalesce(*[F.when(F.col("dim") == i, F.col(d)) for i, d in enumerate(dims)], F.lit(0))
        keyed = F.shiftleft(value, _TIE_BITS) + F.col("tie")
        cuts = _cuts(state.join(F.broadcast(chosen), "node").select("node", "size", keyed.alias("key")), nodes)
        table = spark.createDataFrame([(n["node"], n["dim"], cuts.get(n["node"], 0)) for n in nodes], "node long, dim int, cut long")
        state = cut_lineage(state.join(F.broadcast(table), "node", "left").withColumn("node", F.col("node") * 2 + F.when(
            keyed >= F.col("cut"), 1).otherwise(0)).select("row", "node", "size", "tie", *dims))
        split = {n["node"]: n["left"] for n in nodes}
        leaves = {child: part for node, (first, count) in leaves.items()
                  for child, part in (((2 * node, (first, split[node])), (2 * node + 1, (first + split[node], count - split[node])))
                                      if node in split else ((2 * node, (first, count)),))}
    numbers = spark.createDataFrame([(node, first) for node, (first, _) in leaves.items()], "node long, shard int")
    placed = state.join(F.broadcast(numbers), "node").select("row", "shard", "tie")
    return _with_slots(placed, id_col).select("row.*", "shard", "slot")


def _with_slots(placed: DataFrame, id_col: str) -> DataFrame:
    """Number the rows of each shard from 0, in pieces of bounded size."""
    pieces = placed.groupBy("shard").agg(F.ceil(F.count("*") / SLOT_ROWS).alias("pieces"))
    dealt = placed.join(F.broadcast(pieces), "shard").withColumn("piece", F.floor(F.col("tie") * F.col("pieces") / (1 << _TIE_BITS)))
    counts = dealt.groupBy("shard", "piece").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("piece")) - F.col("count")
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("tie", f"row.{id_col}")) - 1
    return dealt.withColumn("slot", within.cast("long")).join(counts.withColumn("before", before), ["shard", "piece"]) \
        .withColumn("slot", F.col("slot") + F.col("before"))
