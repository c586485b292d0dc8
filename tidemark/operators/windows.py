"""Event-time windows: tumbling, hopping (sliding) and session windows.

Time columns are integer epoch units (seconds or microseconds) and window sizes
are given in the same unit, so every bound is exact.  Windows align to the epoch
and exist only when they hold a row.

Hopping windows are computed from panes: rows are first counted per pane of
``gcd(size, slide)`` (a partial, map-side aggregate that shrinks the data before
any shuffle), and only the pane counts are expanded to the ``size / pane``
windows that contain them.  Expanding rows instead of panes would multiply the
scanned rows by the overlap (720 for a 1 h window sliding by 5 s).
"""

from __future__ import annotations

from math import gcd
from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.functions.time import col_of, floor_to

UNIT_SECONDS = "seconds"
UNIT_MICROS = "micros"

# Above this many windows per pane, counts come from a sweep over +/- events
# instead of expanding every pane to all of its windows.
SWEEP_MIN_OVERLAP = 8


def _to_ts(c: Column, unit: str) -> Column:
    return F.timestamp_seconds(c) if unit == UNIT_SECONDS else F.timestamp_micros(c)


def tumbling(df: DataFrame, time_col: str | Column, size: int, unit: str = UNIT_SECONDS,
             start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Add the bounds of the tumbling window of ``size`` holding each row."""
    t = col_of(time_col)
    s = floor_to(t, size)
    return df.withColumn(start, _to_ts(s, unit)).withColumn(end, _to_ts(s + size, unit))


def window_counts(df: DataFrame, keys: Sequence[str], time_col: str | Column, size: int, slide: int,
                  unit: str = UNIT_SECONDS, out: str = "count", weight: str | Column | None = None,
                  count_col: str | Column | None = None) -> DataFrame:
    """Rows (or a summed weight) per key and hopping window ``[start, start + size)``.

    ``count_col`` counts only rows where that column is not null (SQL ``count(col)``).
    Returns ``keys``, ``window_start``, ``window_end`` (timestamps) and ``out``.
    """
    pane = gcd(size, slide)
    t = col_of(time_col)
    if weight is not None:
        measure = F.sum(col_of(weight))
    elif count_col is not None:
        measure = F.count(col_of(count_col))
    else:
        measure = F.count(F.lit(1))
    panes = (
        df.where(t.isNotNull())
        .groupBy(*keys, floor_to(t, pane).alias("_pane"))
        .agg(measure.alias("_c"))
    )
    if size == slide:
        # tumbling: the panes are the windows
        return panes.select(
            *keys,
            _to_ts(F.col("_pane"), unit).alias("window_start"),
            _to_ts(F.col("_pane") + size, unit).alias("window_end"),
            F.col("_c").alias(out),
        )
    # window starts s (multiples of slide) with s <= pane and pane < s + size
    last_start = floor_to(F.col("_pane"), slide)
    first_start = floor_to(F.col("_pane") - size, slide) + slide
    if pane == slide and size // slide > SWEEP_MIN_OVERLAP:
        starts = range_counts(panes, keys, first_start, last_start, slide, weight="_c", out=out)
        return starts.select(
            *keys,
            _to_ts(F.col("_start"), unit).alias("window_start"),
            _to_ts(F.col("_start") + size, unit).alias("window_end"),
            out,
        )
    expanded = panes.select(
        *keys,
        F.explode(F.sequence(first_start, last_start, F.lit(slide).cast("long"))).alias("_start"),
        "_c",
    )
    return (
        expanded.groupBy(*keys, "_start")
        .agg(F.sum("_c").alias(out))
        .select(
            *keys,
            _to_ts(F.col("_start"), unit).alias("window_start"),
            _to_ts(F.col("_start") + size, unit).alias("window_end"),
            out,
        )
    )


def hopping_aggregate(df: DataFrame, keys: Sequence[str], time_col: str | Column, size: int, slide: int,
                      aggs: Sequence[Column], unit: str = UNIT_SECONDS) -> DataFrame:
    """Any aggregates per key and hopping window, by expanding each row to its windows.

    Use for holistic aggregates (min, max, first/last) with a small overlap;
    for counts and sums :func:`window_counts` pre-aggregates panes first.
    """
    t = col_of(time_col)
    last_start = floor_to(t, slide)
    first_start = floor_to(t - size, slide) + slide
    expanded = df.where(t.isNotNull()).withColumn(
        "_start", F.explode(F.sequence(first_start, last_start, F.lit(slide).cast("long")))
    )
    return (
        expanded.groupBy(*keys, "_start")
        .agg(*aggs)
        .withColumn("window_start", _to_ts(F.col("_start"), unit))
        .withColumn("window_end", _to_ts(F.col("_start") + size, unit))
        .drop("_start")
    )


def tumbling_aggregate(df: DataFrame, keys: Sequence[str], time_col: str | Column, size: int,
                       aggs: Sequence[Column], unit: str = UNIT_SECONDS) -> DataFrame:
    """Aggregates per key and tumbling window of ``size``."""
    t = col_of(time_col)
    return (
        df.where(t.isNotNull())
        .groupBy(*keys, floor_to(t, size).alias("_start"))
        .agg(*aggs)
        .withColumn("window_start", _to_ts(F.col("_start"), unit))
        .withColumn("window_end", _to_ts(F.col("_start") + size, unit))
        .drop("_start")
    )


def session_windows(df: DataFrame, keys: Sequence[str], ts_col: str, gap_seconds: int,
                    aggs: Sequence[Column]) -> DataFrame:
    """Sessions per key closed by ``gap_seconds`` of inactivity; rows exactly one gap apart merge.

    A session ends at its last event plus the gap.  Spark merges sessions
    partially inside each input partition before the shuffle, so a busy key is
    not sent whole to one task as raw rows.
    """
    sw = F.session_window(F.col(ts_col), f"{gap_seconds} seconds")
    return (
        df.where(F.col(ts_col).isNotNull())
        .groupBy(*keys, sw.alias("_session"))
        .agg(*aggs)
        .withColumn("session_start", F.col("_session.start"))
        .withColumn("session_end", F.col("_session.end"))
        .drop("_session")
    )


def gap_sessions(df: DataFrame, keys: Sequence[str], time_col: str, gap: int, aggs: Sequence[Column],
                 unit: str = UNIT_SECONDS, chunk: int | None = None) -> DataFrame:
    """Sessions per key: rows at most ``gap`` apart join one session (exactly ``gap`` apart merge).

    A row opens a session when it comes more than ``gap`` after the key's
    previous row; every row takes the start of the latest opening row as its
    session id, rows of the opening row's own time included.  Both steps are chunked running values, so a busy key is spread
    over many tasks; the final grouping by (key, session) is an ordinary
    aggregate.  Returns ``keys``, ``session_start``, ``session_end`` (last row
    plus the gap) and ``aggs``.
    """
    from tidemark.operators.rolling import Running, previous_row, running

    keys = list(keys)
    chunk = chunk or (3600 if unit == UNIT_SECONDS else 3600 * 1_000_000)
    rows = df.where(F.col(time_col).isNotNull())
    with_prev = previous_row(rows, keys, time_col, time_col, [time_col], prefix="_p_", chunk=chunk)
    opens = F.col(f"_p_{time_col}").isNull() | (F.col(time_col) - F.col(f"_p_{time_col}") > gap)
    marked = with_prev.withColumn("_open", F.when(opens, F.col(time_col)))
    sess = running(marked, keys, time_col, time_col, [Running("_sid", "max", F.col("_open"))], chunk=chunk, peers=True)
    out = sess.groupBy(*keys, "_sid").agg(F.max(time_col).alias("_last"), *aggs)
    return out.withColumn("session_start", _to_ts(F.col("_sid"), unit)).withColumn(
        "session_end", _to_ts(F.col("_last") + gap, unit)
    ).drop("_sid", "_last")


def range_counts(df: DataFrame, keys: Sequence[str], lo: Column, hi: Column, step: int,
                 weight: str | None = None, out: str = "count") -> DataFrame:
    """Sum of weights per key and grid point ``s``, where each row covers ``s`` in ``[lo, hi]`` (step ``step``).

    Rows become a ``+w`` event at ``lo`` and a ``-w`` event at ``hi + step``;
    a running sum over the key's event positions gives the total, which is
    constant up to the next position, so only grid points with a non-zero
    total are produced.  The work follows the number of distinct positions and
    output points, not rows times range length.  Event positions are few per
    key (at most two per distinct range), so one window per key is small even
    for a busy key.  Returns ``keys``, ``_start`` and ``out``.
    """
    from pyspark.sql import Window

    keys = list(keys)
    w_val = F.col(weight) if weight else F.lit(1).cast("long")
    rows = df.where(lo <= hi).select(*keys, lo.alias("_lo"), hi.alias("_hi"), w_val.alias("_w"))
    ends = F.array(F.struct(F.col("_lo").alias("_pos"), F.col("_w").alias("_d")),
                   F.struct((F.col("_hi") + step).alias("_pos"), (-F.col("_w")).alias("_d")))
    events = rows.select(*keys, F.inline(ends)).groupBy(*keys, "_pos").agg(F.sum("_d").alias("_d"))
    order = Window.partitionBy(*keys).orderBy("_pos")
    swept = events.withColumn("_total", F.sum("_d").over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_next", F.lead("_pos").over(order)
    )
    return swept.where(F.col("_total") != 0).select(
        *keys,
        F.explode(F.sequence(F.col("_pos"), F.col("_next") - step, F.lit(step).cast("long"))).alias("_start"),
        F.col("_total").alias(out),
    )
