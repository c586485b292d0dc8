"""Top-N rankings, ordered positions and the text report of a ranking."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_n(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per partition in ``order_by`` order, numbered 1..n.

    ``order_by`` must break every tie so ranks are deterministic.  The filter on
    ``row_number`` lets Spark plan a partial ``WindowGroupLimit`` before the
    shuffle, so at most ``n`` rows per group leave each map task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= n)
    )


def ranking_report(ranked: DataFrame, group_col: str, rank_col: str, line: Column,
                   header_prefix: str = "window end: ", time_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """One text report per group: a header with the group time, then one line per rank.

    Lines are joined by a single newline with none at the end.  Each group holds
    at most the ranking's ``n`` rows, so the per-group list stays small.
    """
    lines = ranked.groupBy(group_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("l")))).alias("_lines")
    )
    header = F.concat(F.lit(header_prefix), F.date_format(F.col(group_col), time_format))
    body = F.array_join(F.transform(F.col("_lines"), lambda x: x["l"]), "\n")
    return lines.select(
        F.col(group_col),
        F.when(F.size("_lines") > 0, F.concat(header, F.lit("\n"), body)).otherwise(header).alias("report"),
    )


def positions(df: DataFrame, order_by: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Global 1-based positions in ``order_by`` order for a bounded table.

    The sort is Spark's range-partitioned distributed sort.  Each sorted row gets
    its partition and in-partition index from ``monotonically_increasing_id``;
    the sorted rows are checkpointed so both passes see the same partitioning,
    then per-partition counts (one row per partition, a proven-small table that
    is broadcast) give each partition its offset.  No single-partition window.
    """
    from tidemark.session import cut_lineage

    sorted_rows = cut_lineage(df.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    local = F.col("_mid") - F.shiftleft(part, 33)
    return (
        sorted_rows.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(pos_col, F.col("_off") + local + 1)
        .drop("_mid", "_part", "_off")
    )


def pruned_window_top_n(df: DataFrame, key: str, time_col: str, size: int, slide: int, n: int,
                        candidates: int = 100, out: str = "views", weight: str | None = None) -> DataFrame:
    """Top ``n`` keys by rows (or a summed positive ``weight``) per hopping window, skipping keys that cannot rank.

    Exact pruning: a key's count in any window is at most its total count.  The
    ``candidates`` keys with the largest totals (a bounded table) are counted
    per window first; the ``n``-th best of them is a lower bound on each
    window's ``n``-th best count, and a key whose total is below that bound is
    dropped for that window before the large aggregation and sort.  Ties with
    the bound are kept, so results equal the unpruned ranking.  Returns
    ``window_start``, ``window_end``, ``rank``, ``key`` and ``out``.
    """
    from math import gcd

    from tidemark.functions.time import floor_to

    pane = gcd(size, slide)
    t = F.col(time_col)
    panes = df.where(t.isNotNull()).groupBy(key, floor_to(t, pane).alias("_pane")).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("_c"))
    panes = panes.withColumn("_u", F.sum("_c").over(Window.partitionBy(key)))
    top_keys = (panes.select(key, "_u").distinct().orderBy(F.col("_u").desc(), F.col(key).asc()).limit(candidates)
                .select(F.col(key).alias("_cand")))
    first = floor_to(F.col("_pane") - size, slide) + slide
    last = floor_to(F.col("_pane"), slide)
    step = F.lit(slide).cast("long")

    def expand(frame: DataFrame) -> DataFrame:
        return frame.select(key, "_u", "_c", F.explode(F.sequence(first, last, step)).alias("_s"))

    cand_counts = (expand(panes.join(F.broadcast(top_keys), F.col(key) == F.col("_cand")))
                   .groupBy(key, "_s").agg(F.sum("_c").alias("_v")))
    bound = (cand_counts.withColumn("_r", F.row_number().over(Window.partitionBy("_s").orderBy(F.col("_v").desc())))
             .where(F.col("_r") == n).select(F.col("_s").alias("_bs"), F.col("_v").alias("_bound")))
    # one row per window: adaptive execution broadcasts it from its measured size
    kept = expand(panes).join(bound, F.col("_s") == F.col("_bs"), "left").where(
        F.col("_u") >= F.coalesce(F.col("_bound"), F.lit(0)))
    counts = kept.groupBy(key, "_s").agg(F.sum("_c").alias(out))
    ranked = top_n(counts, ["_s"], [F.col(out).desc(), F.col(key).asc()], n)
    return ranked.select(
        F.timestamp_seconds("_s").alias("window_start"), F.timestamp_seconds(F.col("_s") + size).alias("window_end"),
        F.col("rank").cast("int").alias("rank"), key, out,
    )
