"""Events of a stream matched in order of time, once no earlier event can still come.

Each micro-batch adds its rows to those that wait, lets the job's batch operators
judge all that event time has passed, and stores the rest for the next one.  Rows that
wait are a table in the run's folder, so a batch costs a few scans and shuffles
however many keys it holds.

All writes are named by the micro-batch, so one that runs again after a failure
replaces its own, and each result is written once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from tidemark.streaming.runner import BoundedRun, run_available

NEVER, ALWAYS = -(1 << 60), 1 << 60       # before and after all event times, in seconds


class SettledRows:
    """Results of a stream's rows, each written when event time has passed all that could change it.

    Event time is the latest ``ts`` seen less ``delay`` seconds; rows that come behind
    it are dropped.  ``settle(rows, before, now)`` gets all rows that wait and returns
    the results that moving event time from ``before`` to ``now`` settles, in columns
    of ``schema``, and the rows to keep.
    """

    def __init__(self, run: BoundedRun, delay: int, settle: Callable[[DataFrame, int, int], tuple[DataFrame, DataFrame]], schema: str,
                 output: str = "output", partition_by: Sequence[str] = ()):
        self.run, self.delay, self.settle, self.partition_by = run, delay, settle, list(partition_by)
        self.schema = T._parse_datatype_string(schema)
        self.output, self.waiting, self.clock, self.ended = (run.path(p) for p in (output, "waiting", "event_time", "input_ended"))

    def process(self, source: DataFrame, finish: bool) -> DataFrame:
        """Read all input there is; ``finish`` declares it complete and settles the rows that still wait."""
        run_available(source.writeStream.foreachBatch(self._step).option("checkpointLocation", self.run.checkpoint("settled")))
        seen = [int(name) for name in self.run.fs.names(self.clock)]
        if finish and seen:
            # marked first: if this is cut short, no later batch settles the same rows again
            self.run.fs.write_bytes(self.ended, b"")
            last = max(seen)
            if not self.run.fs.exists(f"{self._results(2 * last + 1)}/_SUCCESS"):
                results, _ = self.settle(self._waiting(last), self._time(last), ALWAYS)
                self._write(results, 2 * last + 1)
        self.run.fs.mkdirs(self.output)
        return self.run.spark.read.schema(self.schema).parquet(self.output).select(self.schema.names)

    def _results(self, part: int) -> str:
        return f"{self.output}/part={part}"

    def _write(self, results: DataFrame, part: int) -> None:
        results.select(self.schema.names).write.mode("overwrite").partitionBy(*self.partition_by).parquet(self._results(part))

    def _waiting(self, batch_id: int) -> DataFrame:
        return self.run.spark.read.parquet(f"{self.waiting}/{batch_id}")

    def _time(self, batch_id: int) -> int:
        path = f"{self.clock}/{batch_id}"
        return int(self.run.spark.read.text(path).first()[0]) if self.run.fs.exists(path) else NEVER

    def _step(self, batch: DataFrame, batch_id: int) -> None:
        if self.run.fs.exists(self.ended):
            return
        before = self._time(batch_id - 1)
        rows = batch.where(~F.col("is_marker") & (F.col("ts") >= before)).drop("is_marker")
        newest = rows.agg(F.max("ts")).first()[0]
        if newest is None and before == NEVER:
            return
        now = before if newest is None else max(before, newest - self.delay)
        if self.run.fs.exists(f"{self.waiting}/{batch_id - 1}"):
            rows = rows.unionByName(self._waiting(batch_id - 1))
        results, kept = self.settle(rows, before, now)
        self._write(results, 2 * batch_id)
        kept.write.mode("overwrite").parquet(f"{self.waiting}/{batch_id}")
        self.run.fs.write_bytes(f"{self.clock}/{batch_id}", str(now).encode())
