"""Stream forms equal their batch forms, across micro-batches and a stop and restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tidemark.plans import commerce, marketing, payments
from tidemark.streaming import jobs as J


def split_table(src_dir: str, name: str, parts: int) -> tuple[str, list[str]]:
    """Write a table as ``parts`` files (in arrival order) into a staging folder; returns the source folder and the files."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    # streams read in arrival order: by seq or line_no where the table has one
    for arrival in ("seq", "line_no"):
        if arrival in table.column_names:
            table = table.sort_by(arrival)
            break
    out = tempfile.mkdtemp(prefix=f"stream-{name}-")
    staged = tempfile.mkdtemp(prefix=f"staged-{name}-")
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(staged, f"part-{i:04d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return out, paths


def release(paths: list[str], folder: str) -> None:
    for p in paths:
        os.replace(p, os.path.join(folder, os.path.basename(p)))


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reconcile_stream_survives_restart(spark, sf0001):
    orders, ofiles = split_table(sf0001, "order_events", 3)
    receipts, rfiles = split_table(sf0001, "receipts", 3)
    run_folder = tempfile.mkdtemp(prefix="run-")
    release(ofiles[:1], orders)
    release(rfiles[:1], receipts)
    J.tx_reconcile_stream(spark, sf0001, folder=run_folder, order_source=orders, receipt_source=receipts,
                          files_per_trigger=1, finish=False)
    release(ofiles[1:], orders)
    release(rfiles[1:], receipts)
    out = J.tx_reconcile_stream(spark, sf0001, folder=run_folder, order_source=orders, receipt_source=receipts,
                                files_per_trigger=1, finish=True)
    same(out, payments.tx_reconcile(spark, sf0001))


def test_ad_stream_blacklist_equals_batch(spark, sf001):
    run_folder = tempfile.mkdtemp(prefix="run-")
    J.ad_fraud_stream(spark, sf001, folder=run_folder)
    same(J.ad_blacklist_table(spark, run_folder), marketing.ad_click_blacklist(spark, sf001))


def test_hot_pages_stream_survives_restart_and_equals_batch(spark, sf0001):
    from tidemark.plans import weblog

    source, files = split_table(sf0001, "access_log", 4)
    run_folder = tempfile.mkdtemp(prefix="run-")
    release(files[:2], source)
    J.hot_pages_stream(spark, sf0001, folder=run_folder, source=source, files_per_trigger=1)
    release(files[2:], source)
    out = J.hot_pages_stream(spark, sf0001, folder=run_folder, source=source, files_per_trigger=1)
    same(out, weblog.hot_pages(spark, sf0001))
    rejected = weblog.ingest_access_log(spark, sf0001).where("status = 'rejected'").select("line_no")
    lines = spark.read.parquet(os.path.join(sf0001, "access_log.parquet")).join(rejected, "line_no", "left_semi")
    same(spark.read.parquet(f"{run_folder}/rejected").select("line_no", "line"), lines.select("line_no", "line"))


def test_running_word_count_stream_equals_batch(spark, sf0001):
    from tidemark.plans import text

    source, files = split_table(sf0001, "documents", 3)
    run_folder = tempfile.mkdtemp(prefix="run-")
    release(files[:1], source)
    J.running_word_count_stream(spark, sf0001, folder=run_folder, source=source, files_per_trigger=1)
    release(files[1:], source)
    out = J.running_word_count_stream(spark, sf0001, folder=run_folder, source=source, files_per_trigger=1)
    same(out, text.running_word_count(spark, sf0001))


def test_group_apply_stream_equals_batch(spark, sf0001):
    from tidemark.plans import sensors

    source, files = split_table(sf0001, "sensor_readings", 3)
    release(files, source)
    out = J.sensor_group_apply_stream(spark, sf0001, source=source, files_per_trigger=1, folder=tempfile.mkdtemp(prefix="run-"))
    same(out, sensors.sensor_group_apply(spark, sf0001))


def test_hours_are_stored_in_few_files(spark, tmp_path):
    """Many tasks that each write every hour would leave tasks times hours files."""
    rows = spark.range(0, 40_000, 1, 8).selectExpr("id % 97 AS user_id", "id % 1009 AS item_id", "1 AS category_id", "'pv' AS behavior",
                                                   "1700000000 + id % 1000 * 360 AS ts")
    rows.write.parquet(str(tmp_path / "user_behavior.parquet"))
    out = J.hot_items_stream(spark, str(tmp_path), folder=str(tmp_path / "run"))
    same(out, commerce.hot_items(spark, str(tmp_path)))
    hours = len(list(tmp_path.glob("run/parts/folder=*")))
    assert hours >= 100 and len(list(tmp_path.glob("run/parts/*/*/*.parquet"))) <= hours + 2 * 8
