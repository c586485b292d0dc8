"""Side outputs, quarantine tables and SQL registrations."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tidemark.plans import sensors, weblog


def test_side_output_sinks_from_one_pass(spark, sf001):
    out = tempfile.mkdtemp(prefix="side-")
    sensors.write_side_outputs(sensors.sensor_side_output(spark, sf001), out)
    main = spark.read.parquet(f"{out}/output=main")
    side = spark.read.parquet(f"{out}/output=side")
    assert main.where(F.col("temperature") <= 30).count() == 0
    assert main.count() + side.count() == sensors.readings(spark, sf001).count()


def test_access_log_quarantine_keeps_lines_unchanged(spark, sf001):
    base = tempfile.mkdtemp(prefix="ingest-")
    weblog.ingest_access_log_to_tables(spark, sf001, f"{base}/ok", f"{base}/bad")
    ok, bad = spark.read.parquet(f"{base}/ok"), spark.read.parquet(f"{base}/bad")
    assert bad.columns == ["line_no", "line"] and bad.count() > 0
    assert ok.count() + bad.count() == spark.read.parquet(os.path.join(sf001, "access_log.parquet")).count()
    with pytest.raises(Exception):
        weblog.ingest_access_log_to_tables(spark, sf001, f"{base}/ok2", None)


def test_tumble_stats_sql_form_equals_table_form(spark, sf001):
    sensors.readings(spark, sf001).createOrReplaceTempView("readings_sql")
    a = sensors.tumble_stats_sql(spark, "readings_sql")
    b = sensors.sensor_tumble_stats(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_avg_temp_callable_from_sql(spark, sf001):
    job = {r.id: r.avg_temperature for r in sensors.sensor_avg_temp(spark, sf001).collect()}
    sensors.readings(spark, sf001).createOrReplaceTempView("readings_avg")
    sql = {r.id: r.a for r in spark.sql("SELECT id, avg_temp(temperature) AS a FROM readings_avg GROUP BY id").collect()}
    assert job.keys() == sql.keys()
    for k in job:
        assert abs(job[k] - sql[k]) < 1e-9
