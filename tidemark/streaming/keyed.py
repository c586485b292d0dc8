"""User steps on a stream, with typed state per key (``transformWithStateInPandas``).

Rows reach a stateful processor in arrival order and unsorted within a
micro-batch.  This processor keeps, per key, the rows not yet safe to process.
When the watermark passes a row's time no earlier row can still arrive (Spark
drops rows behind the watermark), so the key's step gets these rows in order.
One event-time timer per key wakes the processor for the next rows or timers.
Jobs that match rows of very many short-lived keys use :mod:`tidemark.streaming.settled`.
"""

from __future__ import annotations

import sys
from typing import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidemark.operators.process import KeyedStep, plain_row


class _Attribute:
    """One attribute of a step in the state store: a list, a map or a single value, by its declared type.

    A missing entry stands for an empty list, an empty map or None.
    """

    def __init__(self, handle: StatefulProcessorHandle, name: str, kind: T.DataType):
        self.kind = kind
        if isinstance(kind, T.ArrayType):
            self.store = handle.getListState(name, _record(kind.elementType))
        elif isinstance(kind, T.MapType):
            self.store = handle.getMapState(name, _record(kind.keyType), _record(kind.valueType))
        else:
            self.store = handle.getValueState(name, _record(kind))

    def read(self):
        kind, found = self.kind, self.store.exists()
        if isinstance(kind, T.ArrayType):
            return [_plain(kind.elementType, r) for r in self.store.get()] if found else []
        if isinstance(kind, T.MapType):
            return {_plain(kind.keyType, k): _plain(kind.valueType, v) for k, v in self.store.iterator()} if found else {}
        return _plain(kind, self.store.get()) if found else None

    def write(self, old, new) -> None:
        """Store ``new`` where it differs from the stored ``old``; of a map only the entries that changed."""
        kind = self.kind
        if new == old:
            return
        if not new and (new is None or isinstance(kind, (T.ArrayType, T.MapType))):
            self.store.clear()
        elif isinstance(kind, T.ArrayType):
            self.store.put([_fields(kind.elementType, v) for v in new])
        elif isinstance(kind, T.MapType):
            for k in old.keys() - new.keys():
                self.store.removeKey(_fields(kind.keyType, k))
            for k, v in new.items():
                if k not in old or old[k] != v:
                    self.store.updateValue(_fields(kind.keyType, k), _fields(kind.valueType, v))
        else:
            self.store.update(_fields(kind, new))


def _record(kind: T.DataType) -> T.StructType:
    return kind if isinstance(kind, T.StructType) else T.StructType([T.StructField("value", kind)])


def _fields(kind: T.DataType, value) -> tuple:
    return tuple(value) if isinstance(kind, T.StructType) else (value,)


def _plain(kind: T.DataType, record):
    return tuple(record) if isinstance(kind, T.StructType) else record[0]


class StepProcessor(StatefulProcessor):
    """Keeps rows until the watermark has passed them, then gives them to the key's step in order."""

    def __init__(self, step: Callable[[tuple], KeyedStep], state: T.StructType, rows: T.StructType, out_names: Sequence[str],
                 ts: str, tiebreak: str, tick_ms: int):
        self.step, self.state, self.rows, self.out_names = step, state, rows, list(out_names)
        self.ts, self.tiebreak, self.tick_ms = ts, tiebreak, tick_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting_rows", self.rows)
        self.begun = handle.getValueState("begun", _record(T.BooleanType()))
        self.kept = {f.name: _Attribute(handle, f.name, f.dataType) for f in self.state.fields}

    def _wake(self, times: list[float], watermark_ms: int) -> None:
        """One timer per key, at the earliest of ``times`` and of the timer already set."""
        at = max(int(min(times)), watermark_ms + 1)
        timers = list(self.handle.listTimers())
        if timers and min(timers) <= at:
            return
        for t in timers:
            self.handle.deleteTimer(t)
        self.handle.registerTimer(at)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        names, found = self.rows.names, []
        for pdf in rows:
            live = pdf[~pdf["is_marker"].astype(bool)] if "is_marker" in pdf.columns else pdf
            found.extend(tuple(plain_row(r, self.rows).values()) for r in live[names].itertuples(index=False))
        if found:
            at = names.index(self.ts)
            self.waiting.appendList(found)
            self._wake([min(r[at] for r in found) * self.tick_ms + 1], timerValues.getCurrentWatermarkInMs())
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark_ms = timerValues.getCurrentWatermarkInMs()
        time = watermark_ms / self.tick_ms
        rows = [dict(zip(self.rows.names, r)) for r in self.waiting.get()] if self.waiting.exists() else []
        ready = sorted((r for r in rows if r[self.ts] < time), key=lambda r: (r[self.ts], r[self.tiebreak]))
        later = [r for r in rows if not r[self.ts] < time]
        if ready:
            self.waiting.put([tuple(r.values()) for r in later]) if later else self.waiting.clear()

        step, first = self.step(key), self.step(key)
        stored = {name: a.read() for name, a in self.kept.items()}
        if self.begun.exists():
            for name, value in stored.items():
                setattr(step, name, value.copy() if isinstance(value, (list, dict)) else value)
        out = [row for r in ready for row in step.take(r, self.ts)]
        out.extend(step.advance(time))

        # a step back at its first values needs no state
        idle = all(getattr(step, name) == getattr(first, name) for name in self.kept)
        for name, a in self.kept.items():
            if idle:
                a.store.clear()
            else:
                a.write(stored[name], getattr(step, name))
        self.begun.clear() if idle else self.begun.update((True,))

        for t in list(self.handle.listTimers()):
            self.handle.deleteTimer(t)
        times = [r[self.ts] * self.tick_ms + 1 for r in later] + [t * self.tick_ms for t in step.timers]
        if times:
            self._wake(times, watermark_ms)
        if out:
            yield pd.DataFrame(out, columns=self.out_names, dtype=object)

    def close(self) -> None:
        pass


def keyed_process_stream(df: DataFrame, keys: Sequence[str], step: Callable[[tuple], KeyedStep], schema: T.StructType | str,
                         columns: Sequence[str], ts: str = "ts", tiebreak: str = "seq", tick_ms: int = 1000) -> DataFrame:
    """Run a user's step over a watermarked stream, as ``keyed_process`` does over a table.

    ``step`` is a :class:`KeyedStep` class or a ``partial`` of one.  Its rows hold
    ``columns``; ``ts`` counts units of ``tick_ms`` milliseconds.  Rows wait until
    the watermark has passed them, so the step sees them in ``(ts, tiebreak)``
    order whatever order they came in.  Spark drops rows that come behind the
    watermark.  State is typed columns, so a restart works with changed code as
    long as the declared types stay.
    """
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    # the processor also runs in a driver-side Python process that does not see
    # files added with addPyFile, so the package's classes travel by value
    cloudpickle.register_pickle_by_value(sys.modules["tidemark"])
    state = T._parse_datatype_string(getattr(step, "func", step).state)
    rows = T.StructType([T.StructField(c, df.schema[c].dataType) for c in columns])
    proc = StepProcessor(step, state, rows, out_schema.names, ts, tiebreak, tick_ms)
    return df.groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=proc, outputStructType=out_schema, outputMode="Append", timeMode="EventTime")
