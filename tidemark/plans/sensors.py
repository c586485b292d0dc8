"""Sensor jobs: rolling aggregates, windows, alerts, routing, fingerprints and rankings.

Readings are ordered per sensor by ``(ts, seq)``; ``seq`` is the arrival
position and breaks ties in event time.  Re-sent readings are readings like any
other.  Per-sensor running results are chunked by time (see
:mod:`tidemark.operators.rolling`) because a few sensors carry all the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tidemark.functions.text import hash_code, register_hash_code, split_keep_inner_empties
from tidemark.operators.process import KeyedStep, keyed_process, segmented_scan
from tidemark.operators.ranking import positions, top_n
from tidemark.operators.rolling import Running, first_per_key, previous_row, rows_frame, running
from tidemark.operators.windows import tumbling_aggregate
from tidemark.session import ship_library, small_tasks
from tidemark.sources.tables import read_table

THRESHOLD_HIGH = 30.0


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


# ---------------------------------------------------------------- rolling

def rolling_min_of(df: DataFrame) -> DataFrame:
    """Running minimum temperature per sensor; ``ts`` stays that of the sensor's first reading."""
    run = running(df, ["id"], "ts", "seq", [Running("min_t", "min", F.col("temperature"))])
    first = first_per_key(df, ["id"], "ts", "seq", ["ts"])
    return run.join(first, "id").select("seq", "id", F.col("first_ts").alias("ts"), F.col("min_t").alias("temperature"))


def sensor_rolling_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running minimum temperature per sensor, other fields from its first reading."""
    return rolling_min_of(readings(spark, data_dir))


def rolling_min_by_of(df: DataFrame) -> DataFrame:
    """Per reading, the reading holding the sensor's lowest temperature so far (earliest wins ties)."""
    holder = F.when(F.col("temperature").isNotNull(), F.struct("temperature", "ts", "seq"))
    run = running(df, ["id"], "ts", "seq", [Running("m", "min", holder)])
    return run.select("seq", "id", F.col("m.seq").alias("min_seq"), F.col("m.ts").alias("min_ts"),
                      F.col("m.temperature").alias("min_temperature"))


def sensor_rolling_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_min_by_of(readings(spark, data_dir))


def rolling_max_by_of(df: DataFrame) -> DataFrame:
    """Per reading, the reading holding the sensor's highest temperature so far (earliest wins ties)."""
    holder = F.when(
        F.col("temperature").isNotNull(),
        F.struct(F.col("temperature").alias("t"), (-F.col("ts")).alias("nts"), (-F.col("seq")).alias("nseq")),
    )
    run = running(df, ["id"], "ts", "seq", [Running("m", "max", holder)])
    return run.select("seq", "id", (-F.col("m.nseq")).alias("max_seq"), (-F.col("m.nts")).alias("max_ts"),
                      F.col("m.t").alias("max_temperature"))


def sensor_rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_max_by_of(readings(spark, data_dir))


def sensor_rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custom fold: each reading's own time with the lowest temperature seen so far."""
    run = running(readings(spark, data_dir), ["id"], "ts", "seq", [Running("min_temperature", "min", F.col("temperature"))])
    return run.select("seq", "id", "ts", "min_temperature")


def count_versions(df: DataFrame) -> DataFrame:
    """Number each sensor's readings 1, 2, ... in ``(ts, seq)`` order (the running count)."""
    return running(df, ["id"], "ts", "seq", [Running("version", "sum", F.lit(1).cast("long"))])


def sensor_count_window(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Lowest temperature over every ``n`` consecutive readings of a sensor; partial groups dropped."""
    numbered = count_versions(readings(spark, data_dir)).withColumn("group_no", F.floor((F.col("version") - 1) / n))
    groups = numbered.groupBy("id", "group_no").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct("version", "seq")).alias("_first"),
        F.max(F.struct("version", "seq")).alias("_last"),
        F.min("temperature").alias("min_temperature"),
    )
    return groups.where(F.col("_n") == n).select(
        "id", F.col("group_no").cast("long"), F.col("_first.seq").alias("first_seq"),
        F.col("_last.seq").alias("last_seq"), "min_temperature",
    )


def sensor_over_rows_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and average temperature over each reading and the two before it of the same sensor."""
    out = rows_frame(
        readings(spark, data_dir), ["id"], "ts", "seq", 2,
        [("frame_rows", F.count(F.lit(1))), ("avg_temperature", F.avg("temperature"))],
    )
    return out.select("seq", "id", "ts", "frame_rows", "avg_temperature")


# ---------------------------------------------------------------- windows

def tumble_stats_of(df: DataFrame, size: int = 10) -> DataFrame:
    return tumbling_aggregate(
        df, ["id"], "ts", size, [F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature")]
    ).select("id", "window_start", "window_end", "readings", "avg_temperature")


def sensor_tumble_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading count and average temperature per sensor in 10 s event-time windows."""
    return tumble_stats_of(readings(spark, data_dir))


# The same query through SQL over a registered view of the readings.
TUMBLE_STATS_SPARK_SQL = """
SELECT id, window.start AS window_start, window.end AS window_end,
       count(*) AS readings, avg(temperature) AS avg_temperature
FROM {view}
GROUP BY id, window(timestamp_seconds(ts), '{size} seconds')
"""


def tumble_stats_sql(spark: SparkSession, view: str, size: int = 10) -> DataFrame:
    return spark.sql(TUMBLE_STATS_SPARK_SQL.format(view=view, size=size))


def sensor_window_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest temperature per sensor and 10 s window, with the window's latest reading time."""
    return tumbling_aggregate(
        readings(spark, data_dir), ["id"], "ts", 10,
        [F.min("temperature").alias("min_temperature"), F.max("ts").alias("last_ts")],
    ).select("id", "window_start", "window_end", "min_temperature", "last_ts")


def sensor_window_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading count and earliest / latest time per sensor and 3 s window."""
    return tumbling_aggregate(
        readings(spark, data_dir), ["id"], "ts", 3,
        [F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")],
    ).select("id", "window_start", "window_end", "readings", "first_ts", "last_ts")


def sensor_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of readings per sensor (the continuously updated count, here over the whole table)."""
    return readings(spark, data_dir).groupBy("id").agg(F.count(F.lit(1)).alias("readings"))


def sensor_avg_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average temperature per sensor from a (sum, count) accumulator merged map-side.

    The same aggregate is registered for SQL as ``avg_temp`` by :func:`register_avg_temp`.
    """
    df = readings(spark, data_dir)
    register_avg_temp(spark)
    return df.groupBy("id").agg(
        (F.sum("temperature") / F.count("temperature")).alias("avg_temperature")
    )


def register_avg_temp(spark: SparkSession, name: str = "avg_temp") -> str:
    """Register ``name(temperature)`` as an aggregate callable from SQL (a grouped pandas UDF).

    It suits ad-hoc SQL over bounded groups; jobs use the native aggregate above,
    which combines partial sums before the shuffle.
    """
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("double")
    def avg_temp(t: pd.Series) -> float:
        t = t.dropna()
        return float(t.sum() / len(t)) if len(t) else None

    ship_library(spark)
    spark.udf.register(name, avg_temp)
    return name


def sensor_top2(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The two highest non-null temperatures of each sensor as ranked rows (repeats kept)."""
    df = readings(spark, data_dir).where(F.col("temperature").isNotNull())
    ranked = top_n(df, ["id"], [F.col("temperature").desc(), F.col("seq").asc()], k)
    return ranked.select("id", F.col("rank").cast("int"), "temperature")


def sensor_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading by temperature descending (nulls last, then seq), with its 1-based position."""
    df = readings(spark, data_dir).select("seq", "id", "temperature")
    out = positions(df, [F.col("temperature").desc_nulls_last(), F.col("seq").asc()])
    return out.select("pos", "seq", "id", "temperature")


# ---------------------------------------------------------------- alerts

def value_jump_of(df: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Readings whose temperature moved more than ``threshold`` from the sensor's previous one."""
    known = df.where(F.col("temperature").isNotNull())
    with_prev = previous_row(known, ["id"], "ts", "seq", ["temperature"])
    return with_prev.where(F.abs(F.col("temperature") - F.col("prev_temperature")) > threshold).select(
        "seq", "id", F.col("prev_temperature").alias("previous_temperature"), "temperature"
    )


def sensor_value_jump(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_jump_of(readings(spark, data_dir))


class RiseWatch:
    """Arms a deadline on a rise, disarms on a fall; fires when time reaches the deadline.

    Runs over one segment that starts at a fall (or the sensor's first reading),
    so it starts disarmed with that reading as the previous value.
    """

    def __init__(self, key: tuple, next_start: dict | None, duration: int):
        self.id = key[0]
        self.duration = duration
        self.next_ts = None if next_start is None else next_start["ts"]
        self.prev = None
        self.armed = None

    def process(self, row):
        out = []
        if self.armed is not None and row.ts >= self.armed + self.duration:
            out.append((self.id, int(self.armed), int(self.armed + self.duration)))
            self.armed = None
        t = row.temperature
        if self.prev is not None:
            if t > self.prev and self.armed is None:
                self.armed = int(row.ts)
            elif t < self.prev:
                self.armed = None
        self.prev = t
        return out

    def finish(self):
        if self.armed is not None and (self.next_ts is None or self.next_ts >= self.armed + self.duration):
            return [(self.id, int(self.armed), int(self.armed + self.duration))]
        return []


def sustained_rise_of(df: DataFrame, duration: int = 10) -> DataFrame:
    """Alerts when a sensor's temperature keeps from falling for ``duration`` seconds after a rise."""
    known = df.where(F.col("temperature").isNotNull()).select("id", "ts", "seq", "temperature")
    with_prev = previous_row(known, ["id"], "ts", "seq", ["temperature"])
    falls = F.col("temperature") < F.col("prev_temperature")
    return segmented_scan(
        with_prev.withColumn("_fall", F.coalesce(falls, F.lit(False))).drop("prev_temperature"),
        ["id"], "ts", "seq", F.col("_fall"),
        lambda key, nxt: RiseWatch(key, nxt, duration),
        "id string, armed_ts long, alert_ts long",
    )


def sensor_sustained_rise(spark: SparkSession, data_dir: str) -> DataFrame:
    return sustained_rise_of(readings(spark, data_dir))


# ---------------------------------------------------------------- routing

def tag_high_low(df: DataFrame, threshold: float = THRESHOLD_HIGH) -> DataFrame:
    """Tag each reading 'high' above the threshold, else 'low' (null temperature is 'low')."""
    return df.withColumn("tag", F.when(F.col("temperature") > threshold, "high").otherwise("low"))


def select_tags(tagged: DataFrame, *tags: str) -> DataFrame:
    """Rows carrying any of ``tags``; no tags selects every row."""
    return tagged if not tags else tagged.where(F.col("tag").isin(list(tags)))


def sensor_split_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_high_low(readings(spark, data_dir)).select("seq", "id", "ts", "temperature", "tag")


def side_output_of(df: DataFrame, threshold: float = THRESHOLD_HIGH) -> DataFrame:
    """'main' for readings above the threshold, 'side' for the rest (null included)."""
    return df.select(
        "seq", F.when(F.col("temperature") > threshold, "main").otherwise("side").alias("output"),
        "id", "ts", "temperature",
    )


def sensor_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    return side_output_of(readings(spark, data_dir))


def write_side_outputs(routed: DataFrame, path: str) -> None:
    """Deliver main and side rows to two sinks in one pass: ``path/output=main`` and ``path/output=side``."""
    routed.write.mode("overwrite").partitionBy("output").parquet(path)


# ---------------------------------------------------------------- functions and views

def sensor_hash_code(spark: SparkSession, data_dir: str, factor: int = 20) -> DataFrame:
    """Fingerprint of each distinct sensor id; the same function is registered for SQL."""
    register_hash_code(spark)
    ids = readings(spark, data_dir).select("id").distinct()
    return ids.select("id", hash_code(F.col("id"), factor).alias("hash_code"))


def register_readings_view(spark: SparkSession, data_dir: str, view: str = "sensor_readings_v") -> str:
    """Register the readings as a SQL view with ``event_time`` as a timestamp column."""
    readings(spark, data_dir).withColumn("event_time", F.timestamp_seconds("ts")).createOrReplaceTempView(view)
    return view


def sensor_filter_project(spark: SparkSession, data_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """seq, id and temperature of one sensor's readings, through a SQL view (the table form is equal)."""
    view = register_readings_view(spark, data_dir)
    return spark.sql(f"SELECT seq, id, temperature FROM {view} WHERE id = :sensor", args={"sensor": sensor})


def filter_project_of(df: DataFrame, sensor: str = "sensor_1") -> DataFrame:
    return df.where(F.col("id") == sensor).select("seq", "id", "temperature")


def id_words(df: DataFrame, col: str = "id", sep: str = "_") -> DataFrame:
    """One row per word of ``col`` split at ``sep`` (trailing empty words removed), with its length."""
    return df.select(
        "*", F.posexplode(split_keep_inner_empties(F.col(col), sep)).alias("_p", "word")
    ).withColumn("position", (F.col("_p") + 1).cast("int")).withColumn(
        "length", F.char_length("word").cast("int")
    ).drop("_p")


def sensor_id_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading joined with the words of its id split on '_' and their lengths."""
    return id_words(readings(spark, data_dir)).select("seq", "position", "word", "length")


# ---------------------------------------------------------------- user logic per group

def group_apply(df: DataFrame, keys, fn, schema, window_seconds: int | None = None, ts: str = "ts") -> DataFrame:
    """Apply a pandas function to all rows of each group (or group and tumbling window).

    With ``window_seconds`` the groups are bounded by time, which keeps each call's
    input small however many rows a key has in total.  Small groups travel to
    Python together and are told apart there.
    """
    keys = list(keys)
    if window_seconds:
        df = df.withColumn("window_start", F.timestamp_seconds(F.col(ts) - F.pmod(F.col(ts), window_seconds)))
        keys = keys + ["window_start"]
    ship_library(df.sparkSession)
    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(partial(_apply_to_groups, keys=keys, fn=fn), schema)


def _apply_to_groups(batches: Iterable[pd.DataFrame], keys: list[str], fn) -> Iterator[pd.DataFrame]:
    """Call ``fn`` on each group of rows that come sorted by ``keys``; a group may span batches."""
    open_group: list[pd.DataFrame] = []
    for pdf in batches:
        if pdf.empty:
            continue
        # the open group's last row comes first, to tell whether the group goes on
        known = pd.concat([*(g[keys].tail(1) for g in open_group[-1:]), pdf[keys]])
        group = known.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
        if open_group:
            group, continues = group[1:], group[0] == group[1]
        else:
            continues = True
        starts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(pdf)]
        parts = [pdf.iloc[a:b] for a, b in zip(starts, starts[1:])]
        done = []
        if not continues:
            done.append(fn(_whole(open_group)))
            open_group = []
        for part in parts[:-1]:
            done.append(fn(_whole([*open_group, part])))
            open_group = []
        open_group.append(parts[-1])
        if done:
            yield pd.concat(done, ignore_index=True)
    if open_group:
        yield fn(_whole(open_group))


def _whole(parts: list[pd.DataFrame]) -> pd.DataFrame:
    return (parts[0] if len(parts) == 1 else pd.concat(parts)).reset_index(drop=True)


def _window_profile(pdf: pd.DataFrame) -> pd.DataFrame:
    t = pdf["temperature"].to_numpy(dtype="float64")
    t = t[~np.isnan(t)]
    return pd.DataFrame({
        "id": [pdf["id"].iat[0]],
        "window_start": [pdf["window_start"].iat[0]],
        "readings": [len(pdf)],
        "median_temperature": [float(np.median(t)) if len(t) else None],
        "spread": [float(t.max() - t.min()) if len(t) else None],
    })


def sensor_group_apply(spark: SparkSession, data_dir: str, window_seconds: int = 60) -> DataFrame:
    """A user function per sensor and 1 min window: reading count, median and spread of temperature."""
    small_tasks(spark)
    return group_apply(
        readings(spark, data_dir), ["id"], _window_profile,
        "id string, window_start timestamp, readings long, median_temperature double, spread double",
        window_seconds=window_seconds,
    )


class SilenceWatch(KeyedStep):
    """Reports a sensor that sends nothing for ``gap`` seconds: every reading sets the timer anew."""

    state = f"{KeyedStep.state}, last struct<seq: long, ts: long>"

    def __init__(self, key: tuple, gap: int = 5):
        super().__init__(key)
        self.gap = gap
        self.last = None

    def process(self, row: dict) -> list[tuple]:
        self.last = (row["seq"], row["ts"])
        self.timers = [row["ts"] + self.gap]
        return []

    def on_timer(self, at: int) -> list[tuple]:
        (seq, ts), self.last = self.last, None
        return [(self.key[0], seq, ts, at)]


SILENCES = "id string, last_seq long, last_ts long, silent_at long"


def sensor_keyed_process(spark: SparkSession, data_dir: str, gap: int = 5) -> DataFrame:
    """Silences: a sensor sends nothing for ``gap`` seconds of event time after a reading, its last one included."""
    df = previous_row(readings(spark, data_dir).select("id", "ts", "seq"), ["id"], "ts", "seq", ["ts"])
    resumed = F.coalesce(F.col("ts") - F.col("prev_ts") >= gap, F.lit(False))
    return keyed_process(df, ["id"], partial(SilenceWatch, gap=gap), SILENCES, reset=resumed)


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the jobs above return; tests compare the Spark results with it.
ROLLING_MIN_SQL = """
SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS ts,
       min(temperature) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM sensor_readings
"""

ROLLING_MIN_BY_SQL = """
SELECT seq, id, m.seq AS min_seq, m.ts AS min_ts, m.t AS min_temperature FROM (
  SELECT seq, id, min(CASE WHEN temperature IS NOT NULL THEN {'t': temperature, 'ts': ts, 'seq': seq} END)
         OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
  FROM sensor_readings)
"""

ROLLING_MAX_BY_SQL = """
SELECT seq, id, -m.nseq AS max_seq, -m.nts AS max_ts, m.t AS max_temperature FROM (
  SELECT seq, id, max(CASE WHEN temperature IS NOT NULL THEN {'t': temperature, 'nts': -ts, 'nseq': -seq} END)
         OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
  FROM sensor_readings)
"""

ROLLING_REDUCE_SQL = """
SELECT seq, id, ts,
       min(temperature) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature
FROM sensor_readings
"""

COUNT_WINDOW_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS k FROM sensor_readings)
SELECT id, CAST((k - 1) // 10 AS BIGINT) AS group_no, arg_min(seq, k) AS first_seq, arg_max(seq, k) AS last_seq,
       min(temperature) AS min_temperature
FROM n GROUP BY id, (k - 1) // 10 HAVING count(*) = 10
"""

OVER_ROWS_STATS_SQL = """
SELECT seq, id, ts,
       count(*) OVER w AS frame_rows, avg(temperature) OVER w AS avg_temperature
FROM sensor_readings
WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

TUMBLE_STATS_SQL = """
SELECT id, make_timestamp((ts - ts % 10) * 1000000) AS window_start, make_timestamp((ts - ts % 10 + 10) * 1000000) AS window_end,
       count(*) AS readings, avg(temperature) AS avg_temperature
FROM sensor_readings GROUP BY id, ts - ts % 10
"""

WINDOW_MIN_SQL = """
SELECT id, make_timestamp((ts - ts % 10) * 1000000) AS window_start, make_timestamp((ts - ts % 10 + 10) * 1000000) AS window_end,
       min(temperature) AS min_temperature, max(ts) AS last_ts
FROM sensor_readings GROUP BY id, ts - ts % 10
"""

WINDOW_SPAN_SQL = """
SELECT id, make_timestamp((ts - ts % 3) * 1000000) AS window_start, make_timestamp((ts - ts % 3 + 3) * 1000000) AS window_end,
       count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM sensor_readings GROUP BY id, ts - ts % 3
"""

READING_COUNTS_SQL = "SELECT id, count(*) AS readings FROM sensor_readings GROUP BY id"

AVG_TEMP_SQL = "SELECT id, avg(temperature) AS avg_temperature FROM sensor_readings GROUP BY id"

TOP2_SQL = """
SELECT id, CAST(r AS INTEGER) AS rank, temperature FROM (
  SELECT id, temperature, row_number() OVER (PARTITION BY id ORDER BY temperature DESC, seq) AS r
  FROM sensor_readings WHERE temperature IS NOT NULL) WHERE r <= 2
"""

SORTED_SQL = """
SELECT row_number() OVER (ORDER BY temperature DESC NULLS LAST, seq) AS pos, seq, id, temperature FROM sensor_readings
"""

VALUE_JUMP_SQL = """
SELECT seq, id, p AS previous_temperature, temperature FROM (
  SELECT seq, id, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY ts, seq) AS p
  FROM sensor_readings WHERE temperature IS NOT NULL)
WHERE abs(temperature - p) > 10
"""

SPLIT_HIGH_LOW_SQL = """
SELECT seq, id, ts, temperature, CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS tag FROM sensor_readings
"""

SIDE_OUTPUT_SQL = """
SELECT seq, CASE WHEN temperature > 30 THEN 'main' ELSE 'side' END AS output, id, ts, temperature FROM sensor_readings
"""

FILTER_PROJECT_SQL = "SELECT seq, id, temperature FROM sensor_readings WHERE id = 'sensor_1'"

ID_SPLIT_SQL = """
SELECT seq, CAST(p AS INTEGER) AS position, w AS word, CAST(length(w) AS INTEGER) AS length FROM (
  SELECT seq, unnest(parts) AS w, unnest(range(1, len(parts) + 1)) AS p FROM (
    SELECT seq, CASE WHEN rtrim(id, '_') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(id, '_'), '_') END AS parts
    FROM sensor_readings))
"""
