"""Running a streaming job over a table read as a stream, with restarts and an end-of-input flush.

A stream over files never ends on its own: its last windows and timers stay
open.  Each source is therefore the table's files plus a control folder.  A
run first processes all available data; when the caller declares the input
finished, marker rows with far-future event times are then dropped into the
control folder, one per file and a day apart, and the query runs again from
its checkpoint: the first marker moves the watermark past all real data, the
next ones let each stateful stage evict against it.  Markers never share a
micro-batch with data rows, which would make those rows late.  Jobs let
markers through their filters and drop them right after the watermark.

Progress lives in checkpoint folders below the run folder, so a stopped job
restarts where it left off and file sinks commit each micro-batch once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tidemark.session import SharedFs, ensure_utc, run_dir, ship_library
from tidemark.sources.schemas import TABLES
from tidemark.session import table_path

FAR_FUTURE_SECONDS = 4_102_444_800  # 2100-01-01
MARKERS = 3


class BoundedRun:
    """One run of a streaming job over tables of a data folder (or other input folders)."""

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        ensure_utc(spark)
        self.folder = folder or run_dir(spark, job)
        self.fs = SharedFs(spark)
        spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        ship_library(spark)

    def _is_file(self, path: str) -> bool:
        p, fs = self.fs._path(path)
        return bool(fs.getFileStatus(p).isFile())

    def path(self, *parts: str) -> str:
        return "/".join([self.folder, *parts])

    def source(self, name: str, data_path: str, schema: T.StructType | None = None,
               files_per_trigger: int | None = None) -> DataFrame:
        """Stream ``data_path`` (a Parquet file or folder) plus this run's control folder for ``name``."""
        schema = schema or TABLES[name]
        self.fs.mkdirs(self.path("control", name))
        reader = self.spark.readStream.schema(schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        if self.fs.exists(data_path) and self._is_file(data_path):
            # a file stream watches a folder; keep to the one table file in it
            reader = reader.option("pathGlobFilter", data_path.rstrip("/").rsplit("/", 1)[-1])
            data_path = os.path.dirname(data_path.rstrip("/"))
        data = reader.parquet(data_path).withColumn("is_marker", F.lit(False))
        control_schema = T.StructType(list(schema.fields) + [T.StructField("is_marker", T.BooleanType())])
        control = (self.spark.readStream.schema(control_schema).option("maxFilesPerTrigger", 1)
                   .parquet(self.path("control", name)))
        # a fixed, non-nullable marker column keeps state schemas identical across restarts
        return data.unionByName(control).withColumn("is_marker", F.coalesce(F.col("is_marker"), F.lit(False)))

    def table_source(self, name: str, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
        return self.source(name, table_path(data_dir, name), files_per_trigger=files_per_trigger)

    def finish_input(self, name: str, marker: dict, step: int = 86_400, time: str = "ts") -> None:
        """Declare input ``name`` complete: marker rows far in the future, one per file.

        Each marker's ``time`` is ``step`` (in the column's unit) after the previous one,
        so every stateful stage downstream sees the watermark pass all real data
        and then evicts against it in a later micro-batch.
        """
        schema = TABLES.get(name)
        for i in range(MARKERS):
            row = {f.name: marker.get(f.name) for f in schema.fields}
            row[time] = row[time] + i * step
            df = self.spark.createDataFrame([row], schema).withColumn("is_marker", F.lit(True))
            df.coalesce(1).write.mode("append").parquet(self.path("control", name))

    def run(self, writer, path: str | None = None, finish: bool = True, markers=()) -> None:
        """Process all available input, then, when ``finish``, declare the input complete and flush.

        Markers go in only after the data has been processed, so they never
        share a micro-batch with data rows (which would make those rows late).
        ``markers`` are arguments of :meth:`finish_input`.
        """
        run_available(writer, path)
        if finish:
            for marker in markers:
                self.finish_input(*marker)
            run_available(writer, path)

    def checkpoint(self, query: str) -> str:
        return self.path("checkpoints", query)


def run_available(writer, path: str | None = None):
    """Start a stream writer with the available-now trigger and wait for it."""
    q = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    q.awaitTermination()
    ex = q.exception()
    if ex is not None:
        raise RuntimeError(str(ex))
    return q


def drop_markers(df: DataFrame, event_time: str) -> DataFrame:
    """Drop marker rows after the watermark.

    The predicate compares the event-time value, which keeps the optimizer from
    rewriting it into a filter below the watermark (that would hide the markers
    from it).
    """
    return df.where(~F.col("is_marker") | (F.col(event_time) < F.timestamp_seconds(F.lit(FAR_FUTURE_SECONDS))))


def read_batches(spark: SparkSession, out_path: str, schema: T.StructType | str) -> DataFrame:
    """Everything that micro-batches wrote to ``out_path/batch=<id>`` (empty when there is nothing)."""
    if not any(n.startswith("batch=") for n in SharedFs(spark).names(out_path)):
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("int"))
    return spark.read.parquet(out_path)


def ascending_time(df: DataFrame, ts: str, unit: str = "seconds", name: str = "et") -> DataFrame:
    """Event time for input in time order: the watermark is the largest time seen."""
    conv = F.timestamp_seconds if unit == "seconds" else F.timestamp_millis
    return df.withColumn(name, conv(F.col(ts))).withWatermark(name, "0 seconds")


def bounded_disorder(df: DataFrame, ts: str, delay: str, unit: str = "seconds", name: str = "et") -> DataFrame:
    """Event time for input out of order by at most ``delay``: the watermark trails the largest time by it."""
    conv = F.timestamp_seconds if unit == "seconds" else F.timestamp_millis
    return df.withColumn(name, conv(F.col(ts))).withWatermark(name, delay)
