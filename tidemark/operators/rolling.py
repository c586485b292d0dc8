"""Per-key running aggregates, previous/next rows and short OVER frames, split by time chunks.

A running result per key over an order ``(ts, tiebreak)`` is naturally a window
partitioned by the key, which sends every row of a key to one task: with a few
sensors or one hot user holding a third of the rows that task is the whole job.
Here each key's rows are cut into time chunks of ``chunk`` units:

1. the running value is computed inside each ``(key, chunk)`` (bounded groups),
2. each ``(key, chunk)`` is summarised (one row per chunk: a small table),
3. a running value over the summaries of *earlier* chunks gives each chunk a carry,
4. the carry is folded into the chunk-local value.

Frames that look back a few rows or a short time get copies of the rows they
need from earlier chunks instead of a carry.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.functions.time import floor_to

DEFAULT_CHUNK_SECONDS = 3600
BALANCED = "balanced"


def with_chunks(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, chunk) -> DataFrame:
    """Add ``_chunk``: an ordered chunk id of each row within its key.

    ``chunk`` is a time width (rows of one key and time slice form a chunk) or
    ``"balanced"``: rows are range-partitioned on ``(keys, ts, tiebreak)``, so
    Spark's sampled bounds split a key with a third of all rows over many
    partitions, and the partition index is the chunk.  Chunk ids grow with the
    order inside a key either way.
    """
    if chunk == BALANCED:
        from tidemark.session import cut_lineage

        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        parted = df.repartitionByRange(n, *[F.col(k) for k in keys], F.col(ts), F.col(tiebreak))
        # range bounds come from a sample seeded per evaluation, so the ids are
        # materialised once and every later pass reads the same assignment
        return cut_lineage(parted.withColumn("_chunk", F.spark_partition_id().cast("long")))
    return df.withColumn("_chunk", floor_to(F.col(ts), chunk))


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is ``min``, ``max`` or ``sum`` of ``expr``.

    ``min`` / ``max`` of a struct give arg-min / arg-max rows (first field
    compared first); nulls are ignored, so wrap an expression in ``when`` to skip
    rows.  A count is the ``sum`` of 1.
    """

    name: str
    kind: str
    expr: Column


_AGG = {"min": F.min, "max": F.max, "sum": F.sum}


def _join_carry(local: DataFrame, carry: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join a per-chunk carry table.

    The key is one struct: structs with equal nulls are equal, so a null key is a
    key too, and the join keeps the partitioning of the windows before it.
    """
    return local.join(carry, list(on), "left")


def _with_key(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add the keys as one struct column; returns the frame and the columns that stand for the keys."""
    return (df.withColumn("_key", F.struct(*keys)), ["_key"]) if keys else (df, [])


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "min":
        return F.least(carry, local)
    if kind == "max":
        return F.greatest(carry, local)
    return F.coalesce(carry, F.lit(0)) + local


def running(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, specs: Sequence[Running],
            chunk=DEFAULT_CHUNK_SECONDS, exclusive: bool = False, peers: bool = False) -> DataFrame:
    """Add one column per spec: its value over the key's rows up to and including this one.

    Rows are ordered by ``(ts, tiebreak)``; ``ts`` must not be null.  With
    ``exclusive`` the current row is left out (strictly earlier rows only).  With
    ``peers`` rows equal in both share one value, that of the last of them; this
    needs chunks of a time width.
    ``keys`` may be empty: a running value over the whole table in ``ts`` order,
    still computed chunk by chunk in parallel.
    """
    keys = list(keys)
    with_chunk, keys = _with_key(with_chunks(df, keys, ts, tiebreak, chunk), keys)
    order = Window.partitionBy(*keys, "_chunk").orderBy(ts, tiebreak)
    local_w = order.rangeBetween(Window.unboundedPreceding, Window.currentRow) if peers else order.rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else Window.currentRow
    )
    local = with_chunk
    for s in specs:
        local = local.withColumn(f"_local_{s.name}", _AGG[s.kind](s.expr).over(local_w))
    totals = with_chunk.groupBy(*keys, "_chunk").agg(
        *[_AGG[s.kind](s.expr).alias(f"_tot_{s.name}") for s in specs]
    )
    carry_w = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys, "_chunk",
        *[_AGG[s.kind](F.col(f"_tot_{s.name}")).over(carry_w).alias(f"_carry_{s.name}") for s in specs],
    )
    joined = _join_carry(local, carry, [*keys, "_chunk"])
    for s in specs:
        local_v = F.col(f"_local_{s.name}")
        if exclusive and s.kind == "sum":
            local_v = F.coalesce(local_v, F.lit(0))
        joined = joined.withColumn(s.name, _combine(s.kind, F.col(f"_carry_{s.name}"), local_v))
    drop = ["_key", "_chunk"] + [f"_local_{s.name}" for s in specs] + [f"_carry_{s.name}" for s in specs]
    return joined.drop(*drop)


def first_per_key(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, cols: Sequence[str]) -> DataFrame:
    """The first row per key in ``(ts, tiebreak)`` order, as ``keys`` + ``first_<col>`` columns.

    A plain aggregate of ``min(struct)``, combined map-side before the shuffle.
    """
    first = F.min(F.struct(F.col(ts).alias("_t"), F.col(tiebreak).alias("_b"), *[F.col(c) for c in cols]))
    out = df.groupBy(*keys).agg(first.alias("_first"))
    return out.select(*keys, *[F.col(f"_first.{c}").alias(f"first_{c}") for c in cols])


def previous_row(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, cols: Sequence[str],
                 prefix: str = "prev_", chunk=DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add ``prev_<col>`` from the key's previous row in ``(ts, tiebreak)`` order (null for the first).

    Inside a chunk this is ``lag``; a chunk's first row takes the last row of the
    nearest earlier non-empty chunk, found from one summary row per chunk.
    """
    keys = list(keys)
    payload = F.struct(*[F.col(c) for c in cols])
    with_chunk, keys = _with_key(with_chunks(df, keys, ts, tiebreak, chunk), keys)
    w = Window.partitionBy(*keys, "_chunk").orderBy(ts, tiebreak)
    local = with_chunk.withColumn("_prev", F.lag(payload).over(w)).withColumn(
        "_is_first", F.row_number().over(w) == 1
    )
    last_of_chunk = with_chunk.groupBy(*keys, "_chunk").agg(
        F.max_by(payload, F.struct(F.col(ts), F.col(tiebreak))).alias("_last")
    )
    carry = last_of_chunk.select(
        *keys, "_chunk", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_chunk")).alias("_carry")
    )
    joined = _join_carry(local, carry, [*keys, "_chunk"])
    joined = joined.withColumn("_prev", F.when(F.col("_is_first"), F.col("_carry")).otherwise(F.col("_prev")))
    for c in cols:
        joined = joined.withColumn(f"{prefix}{c}", F.col(f"_prev.{c}"))
    return joined.drop("_key", "_chunk", "_prev", "_is_first", "_carry")


def next_row_within(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, cols: Sequence[str],
                    horizon: int, prefix: str = "next_", chunk=DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add ``next_<col>`` from the key's next row when it lies less than ``horizon`` later.

    Inside a chunk this is ``lead``.  The next row of a chunk's last row is the
    first row of the key's next non-empty chunk, so each chunk's first row is
    copied into the chunk before it (found from one summary row per chunk).
    A successor ``horizon`` or more later is reported as null.
    """
    keys = list(keys)
    base = with_chunks(df, keys, ts, tiebreak, chunk).withColumn("_copy", F.lit(False))
    row_cols = base.columns
    firsts = base.groupBy(*keys, "_chunk").agg(
        F.min(F.struct(F.col(ts).alias("_t"), F.col(tiebreak).alias("_b"),
                       F.struct(*[F.col(c) for c in row_cols]).alias("_row"))).alias("_f")
    )
    order = Window.partitionBy(*keys).orderBy("_chunk")
    copies = (
        firsts.select(F.lag("_chunk").over(order).alias("_target"), F.col("_f._row").alias("_row"))
        .where(F.col("_target").isNotNull())
        .select("_target", "_row.*")
        .withColumn("_chunk", F.col("_target"))
        .withColumn("_copy", F.lit(True))
        .select(*row_cols)
    )
    both = base.unionByName(copies)
    w = Window.partitionBy(*keys, "_chunk").orderBy(ts, tiebreak)
    payload = F.struct(F.col(ts).alias("_t"), *[F.col(c) for c in cols])
    out = both.withColumn("_next", F.lead(payload).over(w)).where(~F.col("_copy"))
    out = out.withColumn("_next", F.when(F.col("_next._t") - F.col(ts) < horizon, F.col("_next")))
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_next.{c}"))
    return out.drop("_chunk", "_copy", "_next")


def rows_frame(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, preceding: int,
               aggs: Sequence[tuple[str, Column]], chunk=DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Aggregates over each row and the ``preceding`` rows before it of the same key.

    Each chunk receives copies of the last ``preceding`` rows before it (taken
    from at most ``preceding`` earlier non-empty chunks, each holding a row).
    ``aggs`` are ``(name, aggregate expression)`` pairs evaluated over the frame.
    """
    keys = list(keys)
    base = with_chunks(df, keys, ts, tiebreak, chunk).withColumn("_copy", F.lit(False))
    cols = base.columns
    tail_order = Window.partitionBy(*keys, "_chunk").orderBy(F.col(ts).desc(), F.col(tiebreak).desc())
    tails = base.withColumn("_r", F.row_number().over(tail_order)).where(F.col("_r") <= preceding)
    tail_lists = tails.groupBy(*keys, "_chunk").agg(
        F.array_sort(F.collect_list(F.struct(F.col(ts).alias("_t"), F.col(tiebreak).alias("_b"),
                                             F.struct(*[F.col(c) for c in cols]).alias("_row")))).alias("_tail")
    )
    chunk_w = Window.partitionBy(*keys).orderBy("_chunk")
    before = tail_lists.select(
        *keys,
        F.lead("_chunk").over(chunk_w).alias("_target"),
        F.flatten(F.collect_list("_tail").over(chunk_w.rowsBetween(-(preceding - 1), 0))).alias("_all"),
    ).where(F.col("_target").isNotNull())
    # the last `preceding` rows (slice with a negative start would drop a shorter array whole)
    before = before.withColumn(
        "_carry", F.slice("_all", F.greatest(F.size("_all") - preceding + 1, F.lit(1)), preceding)
    )
    copies = (
        before.select(F.col("_target"), F.explode("_carry").alias("_c"))
        .select("_target", "_c._row.*")
        .withColumn("_chunk", F.col("_target"))
        .drop("_target")
        .withColumn("_copy", F.lit(True))
        .select(*cols)
    )
    both = base.unionByName(copies)
    frame = Window.partitionBy(*keys, "_chunk").orderBy(ts, tiebreak).rowsBetween(-preceding, 0)
    out = both
    for name, agg in aggs:
        out = out.withColumn(name, agg.over(frame))
    return out.where(~F.col("_copy")).drop("_chunk", "_copy")


def range_frame(df: DataFrame, keys: Sequence[str], ts: str, preceding: int,
                aggs: Sequence[tuple[str, Column]], chunk=DEFAULT_CHUNK_SECONDS, tiebreak: str | None = None) -> DataFrame:
    """Aggregates over rows of the same key with time in ``[ts - preceding, ts]`` (ties share a frame).

    Each row is also copied into every later chunk of its key that starts no
    more than ``preceding`` after it, so every frame is complete inside one
    ``(key, chunk)`` partition.  The chunk table has one row per key and chunk.
    """
    keys = list(keys)
    base = with_chunks(df, keys, ts, tiebreak or ts, chunk).withColumn("_copy", F.lit(False))
    if chunk == BALANCED:      # rows of one time see each other, so they stay in one chunk
        base = base.withColumn("_chunk", F.min("_chunk").over(Window.partitionBy(*keys, ts)))
    cols = base.columns
    starts = base.groupBy(*keys, "_chunk").agg(F.min(ts).alias("_lo")).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_chunk").alias("_target"), "_lo"
    )
    # one row per key and chunk: adaptive execution broadcasts it when its measured size allows
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys] + [
        F.col("_target") > F.col("_chunk"), F.col("_lo") <= F.col(ts) + preceding
    ]
    copies = base.join(starts, cond).withColumn("_chunk", F.col("_target")).withColumn("_copy", F.lit(True)).select(*cols)
    both = base.unionByName(copies)
    frame = Window.partitionBy(*keys, "_chunk").orderBy(F.col(ts)).rangeBetween(-preceding, 0)
    out = both
    for name, agg in aggs:
        out = out.withColumn(name, agg.over(frame))
    return out.where(~F.col("_copy")).drop("_chunk", "_copy")
