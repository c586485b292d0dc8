"""Keyed ordered processing: user logic with per-key state over rows in event order.

The batch form hash-partitions rows by key, sorts each partition by key and
order, and streams the sorted rows through one state machine per key inside
``mapInPandas`` (Arrow batches; no group is ever materialised as a whole).  A
machine is any object with ``process(row) -> iterable of output tuples`` and
``finish() -> iterable of output tuples`` (called when the key's rows end).
"""

from __future__ import annotations

from typing import Callable, Iterable, Iterator, Protocol, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.session import ship_library


class Machine(Protocol):
    def process(self, row) -> Iterable[tuple]: ...

    def finish(self) -> Iterable[tuple]: ...


class KeyedStep:
    """User logic over the rows of one key in time order.

    A subclass names the attributes it keeps between rows, with their types, in
    ``state`` (after ``KeyedStep.state``) and gives them a first value in
    ``__init__``: a plain type keeps one value, an array a list, a map a map.
    ``process`` takes a row as a dict and ``on_timer`` the time of a due timer;
    both return output tuples, may read the clock as ``now`` and may add times
    to the list ``timers`` or take them out.  A timer fires before any row of its
    time.
    The end of a table fires all timers left, so a timer must not renew itself
    for ever.  On a stream the named attributes live in Spark's state store.
    """

    state = "timers array<long>"
    now = None

    def __init__(self, key: tuple):
        self.key = key
        self.timers: list[int] = []

    def process(self, row: dict) -> Iterable[tuple]:
        return []

    def on_timer(self, at: int) -> Iterable[tuple]:
        return []

    def advance(self, time) -> list[tuple]:
        """Fire the timers due at ``time``, earliest first."""
        out: list[tuple] = []
        while self.timers and min(self.timers) <= time:
            at = min(self.timers)
            self.timers.remove(at)
            self.now = at
            out.extend(self.on_timer(at))
        return out

    def take(self, row: dict, ts: str) -> list[tuple]:
        """Move the clock to the row's time and process the row."""
        out = self.advance(row[ts])
        self.now = row[ts]
        return [*out, *self.process(row)]


def plain_row(values: Iterable, schema: T.StructType) -> dict:
    """A row of pandas values as a dict of plain ones: None for nulls, whole numbers where the column holds them."""
    return {f.name: None if _isnull(v) else int(v) if isinstance(f.dataType, T.IntegralType) else v
            for f, v in zip(schema.fields, values)}


class _StepMachine:
    """Runs a step over sorted rows; ``until`` is the time its last timers may see."""

    def __init__(self, step: KeyedStep, rows: T.StructType, ts: str, until: float):
        self.step, self.rows, self.ts, self.until = step, rows, ts, until

    def process(self, row) -> list[tuple]:
        return self.step.take(plain_row(row, self.rows), self.ts)

    def finish(self) -> list[tuple]:
        return self.step.advance(self.until)


def keyed_process(df: DataFrame, keys: Sequence[str], step: Callable[[tuple], KeyedStep], schema: T.StructType | str,
                  ts: str = "ts", tiebreak: str = "seq", reset=None) -> DataFrame:
    """Run a user's step over each key's rows in ``(ts, tiebreak)`` order; returns its outputs.

    A key's rows run in one task, a batch at a time.  Where ``reset`` (a boolean
    Column) marks rows at which a step has no state or timer left, a busy key is
    cut there and spread over many tasks.  For timers on the arrival clock pass the
    arrival column as ``ts``.
    """
    rows, end = df.schema, float("inf")
    if reset is None:
        return keyed_scan(df, keys, [ts, tiebreak], lambda key: _StepMachine(step(key), rows, ts, end), schema)
    return segmented_scan(df, keys, ts, tiebreak, reset,
                          lambda key, following: _StepMachine(step(key), rows, ts, following[ts] if following else end), schema)


def _table(rows: list, names: list[str]) -> pd.DataFrame:
    """Rows as a frame of plain objects: a column with nulls keeps its integers exact."""
    return pd.DataFrame(rows, columns=names, dtype=object)


def keyed_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], factory: Callable[[tuple], Machine],
               schema: T.StructType | str, num_partitions: int | None = None) -> DataFrame:
    """Run ``factory(key)`` machines over each key's rows in ``order``; returns their outputs.

    Rows reach ``process`` as named tuples with the input's columns.
    """
    keys = list(keys)
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = [f.name for f in out_schema.fields]
    in_cols = df.columns
    key_idx = [in_cols.index(k) for k in keys]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        machine = None
        for pdf in batches:
            out: list[tuple] = []
            for row in pdf.itertuples(index=False, name="Row"):
                key = tuple(row[i] for i in key_idx)
                if key != current:
                    if machine is not None:
                        out.extend(machine.finish())
                    current = key
                    machine = factory(key)
                out.extend(machine.process(row))
            if out:
                yield _table(out, names)
        if machine is not None:
            tail = list(machine.finish())
            if tail:
                yield _table(tail, names)

    ship_library(df.sparkSession)
    parted = df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)
    return parted.sortWithinPartitions(*keys, *order).mapInPandas(run, out_schema)


def segmented_scan(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, reset,
                   factory: Callable[[tuple, dict | None], Machine], schema: T.StructType | str,
                   chunk=None) -> DataFrame:
    """Keyed scan over independent segments of each key's rows.

    ``reset`` (a boolean Column) marks rows where the machine's state is known to
    restart (for example a failure after a long gap, or a temperature drop).
    Each segment runs from a reset row to the row before the next one, so one hot
    key is spread over many small tasks.  ``factory(key, next_start)`` receives
    the first row of the following segment as a dict (``None`` at the end of the
    key's rows) so a pending deadline can be settled exactly.

    Segment ids are a chunked running maximum (see :mod:`tidemark.operators.rolling`),
    and the next segment's first row comes from a table of one row per segment.
    """
    from pyspark.sql import Window, functions as F

    from tidemark.operators.rolling import DEFAULT_CHUNK_SECONDS, Running, running

    keys = list(keys)
    cols = df.columns
    flagged = df.withColumn("_reset", reset)
    marker = F.when(F.col("_reset"), F.struct(F.col(ts).alias("_t"), F.col(tiebreak).alias("_b")))
    segd = running(flagged, keys, ts, tiebreak, [Running("_seg", "max", marker)], chunk or DEFAULT_CHUNK_SECONDS)
    segd = segd.withColumn("_seg_t", F.col("_seg._t")).withColumn("_seg_b", F.col("_seg._b")).drop("_seg")
    starts = segd.where(F.col("_reset")).select(
        *keys, "_seg_t", "_seg_b", *[F.col(c).alias(f"_n_{c}") for c in cols]
    )
    order = Window.partitionBy(*keys).orderBy("_seg_t", "_seg_b")
    nxt = starts.select(*keys, "_seg_t", "_seg_b", *[F.lead(f"_n_{c}").over(order).alias(f"_n_{c}") for c in cols])
    # rows before a key's first reset row form a leading segment with null ids
    lead_in = starts.withColumn("_k", F.row_number().over(order)).where(F.col("_k") == 1).select(
        *keys,
        F.lit(None).cast("long").alias("_seg_t"),
        F.lit(None).cast(segd.schema["_seg_b"].dataType).alias("_seg_b"),
        *[F.col(f"_n_{c}") for c in cols],
    )
    seg_table = nxt.unionByName(lead_in)
    joined = segd.alias("r").join(
        seg_table.alias("s"),
        on=[F.col(f"r.{k}") == F.col(f"s.{k}") for k in keys]
        + [F.col("r._seg_t").eqNullSafe(F.col("s._seg_t")), F.col("r._seg_b").eqNullSafe(F.col("s._seg_b"))],
        how="left",
    ).select(*[F.col(f"r.{c}") for c in cols], "r._seg_t", "r._seg_b", *[F.col(f"s._n_{c}") for c in cols])
    seg_keys = [*keys, "_seg_t", "_seg_b"]
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = [f.name for f in out_schema.fields]
    all_cols = joined.columns
    key_idx = [all_cols.index(k) for k in seg_keys]
    user_key_idx = key_idx[: len(keys)]
    next_idx = {c: all_cols.index(f"_n_{c}") for c in cols}
    probe = next_idx[tiebreak]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        machine = None
        for pdf in batches:
            out: list[tuple] = []
            for row in pdf.itertuples(index=False, name="Row"):
                key = tuple(None if _isnull(row[i]) else row[i] for i in key_idx)
                if key != current:
                    if machine is not None:
                        out.extend(machine.finish())
                    current = key
                    nxt_row = None if _isnull(row[probe]) else {c: row[i] for c, i in next_idx.items()}
                    machine = factory(tuple(row[i] for i in user_key_idx), nxt_row)
                out.extend(machine.process(row))
            if out:
                yield _table(out, names)
        if machine is not None:
            tail = list(machine.finish())
            if tail:
                yield _table(tail, names)

    ship_library(df.sparkSession)
    return joined.repartition(*seg_keys).sortWithinPartitions(*seg_keys, ts, tiebreak).mapInPandas(run, out_schema)


def _isnull(v) -> bool:
    if v is None:
        return True
    try:
        return bool(v != v)
    except Exception:
        return False
