"""User steps with state and timers over tables, held against results worked out by hand."""

import sys

from pyspark import cloudpickle

from tidemark.operators.process import KeyedStep, keyed_process
from tidemark.plans import sensors
from tidemark.streaming.jobs import sensor_keyed_process_stream
from tidemark.streaming.keyed import keyed_process_stream
from tidemark.streaming.runner import FAR_FUTURE_SECONDS, BoundedRun, bounded_disorder

cloudpickle.register_pickle_by_value(sys.modules[__name__])      # workers cannot import the tests

READINGS = "id string, ts long, temperature double, seq long"


class Digest(KeyedStep):
    """Ten seconds after a key's first row: its times, and how often each temperature came."""

    state = f"{KeyedStep.state}, times array<long>, seen map<string, long>"

    def __init__(self, key):
        super().__init__(key)
        self.times, self.seen = [], {}

    def process(self, row):
        if not self.timers:
            self.timers.append(int(self.now) + 10)
        self.times.append(row["ts"])
        self.seen[str(row["temperature"])] = self.seen.get(str(row["temperature"]), 0) + 1
        return []

    def on_timer(self, at):
        out = [(self.key[0], at, " ".join(map(str, self.times)), " ".join(f"{k}:{n}" for k, n in sorted(self.seen.items())))]
        self.times, self.seen = [], {}
        return out


DIGEST = "id string, at long, times string, seen string"
ROWS = [("a", 103, 1.5, 2), ("a", 100, 1.5, 1), ("b", 105, None, 3), ("a", 110, 2.0, 4), ("a", 112, 1.5, 5)]
DIGESTS = {("a", 110, "100 103", "1.5:2"), ("a", 120, "110 112", "1.5:1 2.0:1"), ("b", 115, "105", "None:1")}


def test_step_with_list_and_map_state_on_a_table(spark):
    out = keyed_process(spark.createDataFrame(ROWS, READINGS), ["id"], Digest, DIGEST)
    assert {tuple(r) for r in out.collect()} == DIGESTS


def test_silences_by_hand(spark, tmp_path):
    rows = [("a", 0, 1.0, 1), ("a", 4, 1.0, 2), ("a", 9, 1.0, 3), ("b", 7, 1.0, 4)]
    spark.createDataFrame(rows, READINGS).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    got = {tuple(r) for r in sensors.sensor_keyed_process(spark, str(tmp_path)).collect()}
    assert got == {("a", 2, 4, 9), ("a", 3, 9, 14), ("b", 4, 7, 12)}


def test_step_with_list_and_map_state_on_a_stream_across_a_restart(spark, tmp_path):
    source, folder = str(tmp_path / "in"), str(tmp_path / "run")
    for part, finish in ((ROWS[:3], False), (ROWS[3:], True)):
        spark.createDataFrame(part, READINGS).coalesce(1).write.mode("append").parquet(source)
        run = BoundedRun(spark, "digest", folder)           # the second one goes on from the first one's checkpoint
        readings = bounded_disorder(run.source("sensor_readings", source), "ts", "1 second")
        out = keyed_process_stream(readings, ["id"], Digest, DIGEST, ["ts", "temperature", "seq"])
        run.run(out.writeStream.format("parquet").option("checkpointLocation", run.checkpoint("digest")), run.path("out"), finish,
                [("sensor_readings", dict(id="", ts=FAR_FUTURE_SECONDS, seq=-1), 86_400)])
    got = [tuple(r) for r in spark.read.parquet(run.path("out")).collect()]
    assert sorted(got) == sorted(DIGESTS)


def test_silences_on_a_stream_equal_those_of_the_table(spark, sf0001, tmp_path):
    source, folder = str(tmp_path / "in"), str(tmp_path / "run")
    table = spark.read.parquet(f"{sf0001}/sensor_readings.parquet")
    middle = table.approxQuantile("ts", [0.5], 0)[0]
    for part, finish in ((table.where(table.ts < middle), False), (table.where(table.ts >= middle), True)):
        part.repartition(2).write.mode("append").parquet(source)
        got = sensor_keyed_process_stream(spark, sf0001, source=source, folder=folder, finish=finish)
    want = sorted(tuple(r) for r in sensors.sensor_keyed_process(spark, sf0001).collect())
    assert want and sorted(tuple(r) for r in got.collect()) == want
