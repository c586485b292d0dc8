"""Detectors over keyed event sequences: quotas, consecutive patterns, followed-by with timeout."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.operators.ranking import top_n
from tidemark.operators.rolling import DEFAULT_CHUNK_SECONDS, next_row_within


def click_quota(df: DataFrame, keys: Sequence[str], day: Column, order: Sequence[str], limit: int = 10,
                status: str = "status") -> DataFrame:
    """Per (keys, day): the first ``limit`` rows pass, the next one warns, later ones are dropped.

    Returns the passing rows and the warning rows tagged ``pass`` / ``warn`` in
    one frame.  The filter on the row number lets Spark keep at most
    ``limit + 1`` rows per group in each map task before the shuffle, so a
    flooding user/ad pair never moves its whole flood.
    """
    with_day = df.withColumn("day", day)
    ranked = top_n(with_day, [*keys, "day"], [F.col(c).asc() for c in order], limit + 1, rank_col="_n")
    return ranked.withColumn(status, F.when(F.col("_n") <= limit, "pass").otherwise("warn")).drop("_n")


def consecutive_pair(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, is_first: Column,
                     is_second: Column, within: int, chunk=DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Rows matching ``is_first`` whose immediate next row of the key matches ``is_second`` less than ``within`` later.

    The next row is found over all of the key's rows, so any row in between breaks
    the pair.  Returns each first row with ``next_<col>`` columns of its partner.
    """
    flagged = df.withColumn("_first", is_first).withColumn("_second", is_second)
    cols = [c for c in flagged.columns if c not in keys]
    paired = next_row_within(flagged, keys, ts, tiebreak, cols, within, chunk=chunk)
    return paired.where(F.col("_first") & F.coalesce(F.col("next__second"), F.lit(False))).drop(
        "_first", "_second", "next__first", "next__second"
    )


def followed_by(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, is_start: Column, is_end: Column,
                end_cols: Sequence[str], within: int) -> DataFrame:
    """Pair each start row with the first later end row of the key; paid when less than ``within`` later.

    Rows in between are skipped.  Adds ``status`` (``matched`` / ``timeout``),
    ``end_<col>`` for matched rows, ``deadline`` (start time + ``within``) and
    ``pair_<tiebreak>``, which names the end row even when it came too late.
    Keys are entities with few rows each (an order), so the per-key frame is small.
    """
    # rows after this one = rows before it in reverse order: a running frame, linear in the key's rows
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc(), F.col(tiebreak).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    end_struct = F.when(is_end, F.struct(F.col(ts).alias("_t"), F.col(tiebreak).alias("_b"), *[F.col(c) for c in end_cols]))
    found = df.withColumn("_is_start", is_start).withColumn("_end", F.min(end_struct).over(w)).where(F.col("_is_start"))
    matched = F.col("_end").isNotNull() & (F.col("_end._t") - F.col(ts) < within)
    out = found.withColumn("status", F.when(matched, "matched").otherwise("timeout"))
    out = out.withColumn("end_ts", F.when(matched, F.col("_end._t")))
    for c in end_cols:
        out = out.withColumn(f"end_{c}", F.when(matched, F.col(f"_end.{c}")))
    out = out.withColumn(f"pair_{tiebreak}", F.col("_end._b"))
    return out.withColumn("deadline", F.col(ts) + within).drop("_is_start", "_end")
