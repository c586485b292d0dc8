"""Windows over a stream that count every row, however late it arrives.

A watermark drops rows that come after their window has closed.  Here each
micro-batch first shrinks its rows to partial values and stores them by time, one
folder an hour.  Then it writes the windows that have ended since the last batch, and
writes anew those that its late rows have changed.  Only folders of such windows are
read.  The result is the last revision of each window, so it depends neither on the
order of rows nor on how they are split into micro-batches.

All writes are named by the micro-batch, so one that runs again after a failure
replaces its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.streaming.runner import BoundedRun, run_available

FOLDER_SECONDS = 3_600
RANGES = 200          # time ranges that one batch's filter names at most


def merge_ranges(ranges: list[tuple[int, int]], gap: int) -> list[tuple[int, int]]:
    """Join time ranges that lie at most ``gap`` apart, and then the nearest ones until at most ``RANGES`` are left."""
    merged: list[tuple[int, int]] = []
    for low, high in sorted(ranges):
        if merged and low - merged[-1][1] <= gap:
            merged[-1] = merged[-1][0], max(high, merged[-1][1])
        else:
            merged.append((low, high))
    return merged if len(merged) <= RANGES else merge_ranges(merged, max(1, 2 * gap))


class RevisedWindows:
    """Windows of ``size`` seconds kept up to date in a run's folder.

    ``shrink`` turns a micro-batch into partial values with a column ``at`` (epoch
    seconds); ``windows`` turns the partial values of any time range into rows with
    ``window_start`` and ``window_end``.  ``keys`` name what is revised as a whole.
    """

    def __init__(self, run: BoundedRun, size: int, shrink: Callable[[DataFrame], DataFrame], windows: Callable[[DataFrame], DataFrame],
                 keys: Sequence[str] = ("window_start",)):
        self.run, self.size, self.shrink, self.windows, self.keys = run, size, shrink, windows, list(keys)
        self.parts, self.output, self.clock = run.path("parts"), run.path("output"), run.path("clock")

    def process(self, source: DataFrame, finish: bool) -> DataFrame:
        """Read all input there is; ``finish`` also closes the windows that no later row has ended yet."""
        run_available(source.writeStream.foreachBatch(self._step).option("checkpointLocation", self.run.checkpoint("windows")))
        seen = [int(name) for name in self.run.fs.names(self.clock)]
        if finish and seen:
            self._revise(2 * max(seen) + 1, [], self._time(max(seen)), None)
            self._set_time(max(seen), None)
        if not self.run.fs.exists(self.output):
            return self.windows(self.shrink(self.run.spark.createDataFrame([], source.schema)))
        revisions = self.run.spark.read.parquet(self.output)
        last = F.max("revision").over(Window.partitionBy(*self.keys))
        return revisions.withColumn("_last", last).where("revision = _last").drop("revision", "_last")

    def _time(self, batch_id: int) -> int | None:
        """Latest event time up to a batch; None if there is no such time or the input had ended."""
        path = f"{self.clock}/{batch_id}"
        text = self.run.spark.read.text(path).first() if self.run.fs.exists(path) else None
        return int(text[0]) if text and text[0] != "end" else None

    def _ended(self, batch_id: int) -> bool:
        path = f"{self.clock}/{batch_id}"
        return self.run.fs.exists(path) and self.run.spark.read.text(path).first()[0] == "end"

    def _set_time(self, batch_id: int, time: int | None) -> None:
        self.run.fs.write_bytes(f"{self.clock}/{batch_id}", b"end" if time is None else str(time).encode())

    def _step(self, batch: DataFrame, batch_id: int) -> None:
        parts = self.shrink(batch.where(~F.col("is_marker"))).withColumn("folder", F.floor(F.col("at") / FOLDER_SECONDS)).withColumn(
            "batch", F.lit(batch_id)).persist()
        met = parts.groupBy("folder").agg(F.min("at"), F.max("at")).collect()       # a row an hour
        # rows of an hour lie together, so that few tasks write to each folder; a busy hour is still split
        by_hour = parts.repartitionByRange("folder", "at", F.xxhash64(*parts.columns))
        by_hour.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("folder", "batch").parquet(self.parts)
        parts.unpersist()
        before, ended = self._time(batch_id - 1), self._ended(batch_id - 1)
        times = [high for _, _, high in met] + ([before] if before is not None else [])
        # after the input was declared finished, all windows count as ended
        now = None if ended or not times else max(times)
        self._revise(2 * batch_id, [(low, high) for _, low, high in met], before, now, ended)
        if times or ended:
            self._set_time(batch_id, now)

    def _revise(self, revision: int, changed: list[tuple[int, int]], before: int | None, now: int | None, only_changed: bool = False) -> None:
        """Write the windows that hold a changed time, or that ended after ``before``; all of them have ended by ``now``."""
        changed = merge_ranges(changed, self.size)
        start, end = F.unix_seconds("window_start"), F.unix_seconds("window_end")
        wanted = [(start <= high) & (end > low) for low, high in changed]
        ranges = [(low - self.size, high + self.size) for low, high in changed]
        if not only_changed:
            wanted.append(F.lit(True) if before is None else end > before)
            ranges.append((float("-inf") if before is None else before - self.size, float("inf")))
        folders = [int(name.split("=")[1]) for name in self.run.fs.names(self.parts) if name.startswith("folder=")]
        near = [f"{self.parts}/folder={k}" for k in folders
                if any(k * FOLDER_SECONDS <= high and (k + 1) * FOLDER_SECONDS > low for low, high in ranges)]
        if near:
            stored = self.run.spark.read.option("basePath", self.parts).parquet(*near).where(F.col("batch") <= revision // 2).drop("folder", "batch")
            rows = self.windows(stored).where(reduce(lambda a, b: a | b, wanted))
            rows = rows if now is None else rows.where(end <= now)
            rows.write.mode("overwrite").parquet(f"{self.output}/revision={revision}")
