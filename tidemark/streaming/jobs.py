"""Streaming jobs over the event tables read as streams.

Every job takes ``(spark, data_dir)`` and keyword options: ``folder`` (the run
folder holding checkpoints and outputs; reuse it to restart), ``source`` (the
input files, by default the table), ``files_per_trigger`` and ``finish``
(declare the input complete so the last windows and timers close).  It runs
the stream with the available-now trigger and returns the rows its output
holds.  Outputs are file sinks or ``foreachBatch`` writes keyed by batch id, so
a replayed micro-batch overwrites its own output and a restart neither loses
nor repeats rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.functions.time import floor_to, local_date
from tidemark.operators.ranking import pruned_window_top_n, top_n
from tidemark.operators.windows import hopping_aggregate, range_counts, window_counts
from tidemark.plans.clicks import processing_time_counts
from tidemark.plans.commerce import page_views
from tidemark.plans.marketing import LOCAL_ZONE, capped_clicks_of
from tidemark.plans.payments import PAY_WINDOW, RECEIPT_LOWER, RECEIPT_UPPER, pay_timeout_of, payments_of, reconcile_payments
from tidemark.plans.security import consecutive_fails_of
from tidemark.plans.sensors import SILENCES, SilenceWatch
from tidemark.session import table_path
from tidemark.streaming.keyed import keyed_process_stream
from tidemark.streaming.revisions import RevisedWindows
from tidemark.streaming.runner import FAR_FUTURE_SECONDS, BoundedRun, ascending_time, bounded_disorder, drop_markers, read_batches, run_available
from tidemark.streaming.settled import ALWAYS, SettledRows

# How long the streams that match single events in order wait for late rows.
LATENESS = 12 * 3_600


def _run(spark, job, folder):
    return BoundedRun(spark, job, folder)


# ---------------------------------------------------------------- commerce

def hot_items_stream(spark: SparkSession, data_dir: str, *, folder: str | None = None, source: str | None = None,
                     files_per_trigger: int | None = None, finish: bool = True) -> DataFrame:
    """Top five items per 1 h window sliding by 5 min.

    A window's ranking is written when event time has passed its end, and anew
    whenever a late row has changed it.
    """
    run = _run(spark, "hot_items_stream", folder)
    src = run.source("user_behavior", source or table_path(data_dir, "user_behavior"), files_per_trigger=files_per_trigger)

    def shrink(batch: DataFrame) -> DataFrame:
        return page_views(batch).groupBy("item_id", floor_to(F.col("ts"), 300).alias("at")).agg(F.count(F.lit(1)).alias("c"))

    def rank(parts: DataFrame) -> DataFrame:
        return pruned_window_top_n(parts, "item_id", "at", 3_600, 300, 5, weight="c")

    return RevisedWindows(run, 3_600, shrink, rank).process(src, finish)


def unique_visitors_stream(spark: SparkSession, data_dir: str, *, folder: str | None = None, source: str | None = None,
                           files_per_trigger: int | None = None, finish: bool = True) -> DataFrame:
    """Exact distinct viewing users per UTC hour; an hour is written anew when a late row adds to it."""
    run = _run(spark, "unique_visitors_stream", folder)
    src = run.source("user_behavior", source or table_path(data_dir, "user_behavior"), files_per_trigger=files_per_trigger)

    def shrink(batch: DataFrame) -> DataFrame:
        return page_views(batch).select("user_id", floor_to(F.col("ts"), 3_600).alias("at")).distinct()

    def count(parts: DataFrame) -> DataFrame:
        hours = parts.distinct().groupBy("at").agg(F.count(F.lit(1)).alias("visitors"))
        return hours.select(F.timestamp_seconds("at").alias("window_start"), F.timestamp_seconds(F.col("at") + 3_600).alias("window_end"), "visitors")

    return RevisedWindows(run, 3_600, shrink, count).process(src, finish)


# ---------------------------------------------------------------- marketing

def app_channel_stats_stream(spark: SparkSession, data_dir: str, *, folder: str | None = None, source: str | None = None,
                             files_per_trigger: int | None = None, finish: bool = True, size: int = 3600, slide: int = 5) -> DataFrame:
    """Channel statistics per 1 h window sliding by 5 s; windows that late rows change are written anew."""
    run = _run(spark, "app_channel_stats_stream", folder)
    src = run.source("app_events", source or table_path(data_dir, "app_events"), files_per_trigger=files_per_trigger)

    def shrink(batch: DataFrame) -> DataFrame:
        at = floor_to(F.floor(F.col("ts") / 1000), slide).alias("at")
        return batch.where(F.col("behavior") != "uninstall").groupBy("channel", "behavior", at).agg(F.count(F.lit(1)).alias("c"))

    def count(parts: DataFrame) -> DataFrame:
        counts = window_counts(parts, ["channel", "behavior"], "at", size, slide, weight="c", out="events")
        return counts.select("window_start", "window_end", "channel", "behavior", "events")

    return RevisedWindows(run, size, shrink, count).process(src, finish)


def ad_fraud_stream(spark: SparkSession, data_dir: str, *, folder: str | None = None, source: str | None = None,
                    files_per_trigger: int | None = None, finish: bool = True, delay: int = LATENESS) -> DataFrame:
    """Streaming ad job: cap clicks per (user, ad, UTC+08:00 day), write warnings, count passing clicks per province.

    Of each (user, ad, local day) at most the clicks up to its warning are kept, until
    the day has ended; tagged clicks go to a table (warnings are its 'warn' rows, the
    blacklist), and a second stream counts the passing ones in 1 day windows
    sliding by 1 h.  Returns the province counts.
    """
    run = _run(spark, "ad_fraud_stream", folder)
    src = run.source("ad_clicks", source or table_path(data_dir, "ad_clicks"), files_per_trigger=files_per_trigger)
    columns = ["user_id", "ad_id", "province", "city", "ts", "seq"]

    def cap(rows: DataFrame, before: int, now: int) -> tuple[DataFrame, DataFrame]:
        passed = capped_clicks_of(rows.where(F.col("ts") < now))
        open_days = passed.where(F.col("day") >= local_date(F.lit(now), LOCAL_ZONE)) if now < ALWAYS else passed.limit(0)
        return passed.where(F.col("ts") >= before), rows.where(F.col("ts") >= now).unionByName(open_days.select(columns))

    tagged = "user_id string, ad_id string, province string, city string, ts long, seq long, status string"
    SettledRows(run, delay, cap, tagged, "tagged").process(src.select(*columns, "is_marker"), finish)
    clicks = spark.readStream.schema(tagged).parquet(run.path("tagged")).withColumn("is_marker", F.lit(False))

    def shrink(batch: DataFrame) -> DataFrame:
        passing = batch.where(F.col("status") == "pass")
        return passing.groupBy("province", floor_to(F.col("ts"), 3_600).alias("at")).agg(F.count(F.lit(1)).alias("c"))

    def count(parts: DataFrame) -> DataFrame:
        counts = window_counts(parts, ["province"], "at", 86_400, 3_600, weight="c", out="clicks")
        return counts.select("window_start", "window_end", "province", "clicks")

    return RevisedWindows(run, 86_400, shrink, count).process(clicks, finish)


def ad_blacklist_table(spark: SparkSession, folder: str) -> DataFrame:
    """The blacklist written by :func:`ad_fraud_stream`: one warning per user, ad and local day."""
    tagged = spark.read.parquet(f"{folder}/tagged")
    return tagged.where(F.col("status") == "warn").select(
        "user_id", "ad_id", local_date("ts", "+08:00").alias("day"),
        F.timestamp_seconds("ts").alias("ts"), F.lit("Click ad over 10 times today.").alias("message"),
    )


# ---------------------------------------------------------------- security

def login_fail_window_stream(spark: SparkSession, data_dir: str, *, folder: str | None = None, source: str | None = None,
                             files_per_trigger: int | None = None, finish: bool = True) -> DataFrame:
    """Alerts per user and 2 s window sliding by 1 s with two or more attempts and no success.

    A late row can raise an alert or, if it is a success, take one back.
    """
    run = _run(spark, "login_fail_window_stream", folder)
    src = run.source("login_events", source or table_path(data_dir, "login_events"), files_per_trigger=files_per_trigger)

    def shrink(batch: DataFrame) -> DataFrame:
        return batch.groupBy("user_id", F.col("ts").alias("at")).agg(
            F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("event_type") == "success").alias("successes"))

    def judge(parts: DataFrame) -> DataFrame:
        sums = [F.sum("attempts").alias("attempts"), F.sum("successes").alias("successes"),
                F.timestamp_seconds(F.min("at")).alias("first_ts"), F.timestamp_seconds(F.max("at")).alias("last_ts")]
        return hopping_aggregate(parts, ["user_id"], "at", 2, 1, sums).where("attempts >= 2")

    judged = RevisedWindows(run, 2, shrink, judge, ["user_id", "window_start"]).process(src, finish)
    return judged.where("successes = 0").select("user_id", "window_start", "window_end", "first_ts", "last_ts", "attempts")


def login_fail_stream(spark: SparkSession, data_dir: str, *, folder: str | None = None, source: str | None = None,
                      files_per_trigger: int | None = None, finish: bool = True, delay: int = LATENESS, within: int = 2) -> DataFrame:
    """Consecutive failed logins within 2 s, matched in event-time order once time has passed the rows."""
    run = _run(spark, "login_fail_stream", folder)
    src = run.source("login_events", source or table_path(data_dir, "login_events"), files_per_trigger=files_per_trigger)

    def match(rows: DataFrame, before: int, now: int) -> tuple[DataFrame, DataFrame]:
        end = F.unix_seconds("first_ts") + within
        return consecutive_fails_of(rows, within).where((end > before) & (end <= now)), rows.where(F.col("ts") + within > now)

    pairs = "user_id string, first_seq long, first_ts timestamp, second_seq long, second_ts timestamp"
    return SettledRows(run, delay, match, pairs).process(src.select("user_id", "event_type", "ts", "seq", "is_marker"), finish)


# ---------------------------------------------------------------- payments

def order_pay_timeout_stream(spark: SparkSession, data_dir: str, *, folder: str | None = None, source: str | None = None,
                             files_per_trigger: int | None = None, finish: bool = True, delay: int = LATENESS) -> DataFrame:
    """Per create: 'paid' by the order's next pay within 15 min, else 'timeout', once event time passes the deadline.

    Paid and timed-out orders are written to separate outputs.
    """
    run = _run(spark, "order_pay_timeout_stream", folder)
    src = run.source("order_events", source or table_path(data_dir, "order_events"), files_per_trigger=files_per_trigger)

    def judge(rows: DataFrame, before: int, now: int) -> tuple[DataFrame, DataFrame]:
        deadline = F.unix_seconds("create_ts") + PAY_WINDOW
        return pay_timeout_of(rows).where((deadline > before) & (deadline <= now)), rows.where(F.col("ts") + PAY_WINDOW > now)

    orders = "order_id long, create_seq long, create_ts timestamp, status string, pay_ts timestamp, tx_id string, timeout_ts timestamp"
    return SettledRows(run, delay, judge, orders, partition_by=["status"]).process(
        src.select("order_id", "event_type", "tx_id", "ts", "seq", "is_marker"), finish)


def tx_reconcile_stream(spark: SparkSession, data_dir: str, *, folder: str | None = None, order_source: str | None = None,
                        receipt_source: str | None = None, files_per_trigger: int | None = None, finish: bool = True,
                        delay: int = LATENESS) -> DataFrame:
    """Payments and receipts as two streams, matched one to one per transaction id as event time passes.

    Rows of a transaction id further apart than a match may be are settled apart.
    The three outcomes are written to separate outputs.
    """
    run = _run(spark, "tx_reconcile_stream", folder)
    orders = run.source("order_events", order_source or table_path(data_dir, "order_events"), files_per_trigger=files_per_trigger)
    receipts = run.source("receipts", receipt_source or table_path(data_dir, "receipts"), files_per_trigger=files_per_trigger)
    pays = payments_of(orders).select(
        "tx_id", F.lit("pay").alias("side"), "ts", "seq", "order_id", F.lit(None).cast("string").alias("channel"), "is_marker")
    both = pays.unionByName(receipts.select(
        "tx_id", F.lit("receipt").alias("side"), "ts", "seq", F.lit(None).cast("long").alias("order_id"), "channel", "is_marker"))
    reach = max(-RECEIPT_LOWER, RECEIPT_UPPER)

    def match(rows: DataFrame, before: int, now: int) -> tuple[DataFrame, DataFrame]:
        settled, kept = rows, rows.limit(0)
        if now < ALWAYS:
            # from the last row back: the end of the run of rows that a chain of matches could join
            later = Window.partitionBy("tx_id").orderBy(F.col("ts").desc())
            gap = F.coalesce(F.lag("ts").over(later) - F.col("ts") > reach, F.lit(True))
            ends = rows.withColumn("_gap", gap).withColumn("_end", F.min(F.when(F.col("_gap"), F.col("ts"))).over(later))
            settled, kept = (ends.where(c).drop("_gap", "_end") for c in (F.col("_end") + reach < now, F.col("_end") + reach >= now))
        return reconcile_payments(settled.where("side = 'pay'"), settled.where("side = 'receipt'")), kept

    outcomes = ("status string, tx_id string, order_id long, pay_seq long, pay_ts timestamp, receipt_seq long, receipt_ts timestamp, "
                "channel string")
    return SettledRows(run, delay, match, outcomes, partition_by=["status"]).process(both, finish)


# ---------------------------------------------------------------- web log

def hot_pages_stream(spark: SparkSession, data_dir: str, *, folder: str | None = None, source: str | None = None,
                     files_per_trigger: int | None = None, size: int = 600, slide: int = 5, delay: int = 1,
                     lateness: int = 60, n: int = 3) -> DataFrame:
    """The hot-pages ranking over the access log read as a stream in line order.

    Lateness is judged per line against the largest time on earlier lines, which
    Spark's per-batch watermark cannot express, so each micro-batch carries that
    maximum from the previous ones and computes the in-batch part chunk by chunk.
    Each batch stores its requests' window ranges, re-ranks the windows it
    touched from all stored ranges, and writes those rankings as a revision; the
    result is the last revision of each window.  Rejected lines and requests too
    late for every window go to side tables.
    """
    from tidemark.operators.rolling import Running, running
    from tidemark.plans.weblog import _first_open_start, exclude_static_assets
    from tidemark.sources.text import parse_access_log

    run = _run(spark, "hot_pages_stream", folder)
    log = run.source("access_log", source or table_path(data_dir, "access_log"), files_per_trigger=files_per_trigger)
    paths = {k: run.path(k) for k in ["progress", "contrib", "rankings", "late", "rejected"]}
    rank_schema = "window_start timestamp, window_end timestamp, rank int, url string, views long"

    def step(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_access_log(batch.where(~F.col("is_marker")).withColumn("raw", F.col("line"))).cache()
        parsed.where(F.col("status") == "rejected").select("line_no", F.col("raw").alias("line")).write.mode("overwrite").parquet(
            f"{paths['rejected']}/batch={batch_id}")
        prev = read_batches(spark, paths["progress"], "max_t long").where(F.col("batch") < batch_id)
        carry = prev.agg(F.max("max_t")).first()[0]
        lines = exclude_static_assets(parsed.where(F.col("status") == "ok")).withColumn("t", F.unix_seconds("ts"))
        with_m = running(lines, [], "line_no", "line_no", [Running("_m", "max", F.col("t"))], chunk=100_000, exclusive=True)
        m = F.greatest(F.col("_m"), F.lit(carry)) if carry is not None else F.col("_m")
        req = with_m.withColumn("wm", m - delay).where(F.col("method") == "GET").withColumn(
            "s_lo", _first_open_start(F.col("t"), F.col("wm"), size, slide, lateness)
        ).withColumn("s_hi", F.col("t") - F.pmod(F.col("t"), F.lit(slide))).cache()
        new_max = lines.agg(F.max("t")).first()[0]
        top = max(x for x in [carry, new_max] if x is not None) if (carry is not None or new_max is not None) else None
        req.where(F.col("s_lo") > F.col("s_hi")).select("line_no", "ip", "ts", "url").write.mode("overwrite").parquet(
            f"{paths['late']}/batch={batch_id}")
        counted = req.where(F.col("s_lo") <= F.col("s_hi"))
        counted.groupBy("url", "s_lo", "s_hi").agg(F.count(F.lit(1)).alias("c")).write.mode("overwrite").parquet(
            f"{paths['contrib']}/batch={batch_id}")
        bounds = counted.agg(F.min("s_lo"), F.max("s_hi")).first()
        spark.createDataFrame([(top,)], "max_t long").write.mode("overwrite").parquet(f"{paths['progress']}/batch={batch_id}")
        parsed.unpersist()
        req.unpersist()
        if bounds[0] is None:
            return
        lo, hi = bounds
        stored = spark.read.parquet(paths["contrib"]).where(
            (F.col("batch") <= batch_id) & (F.col("s_hi") >= lo) & (F.col("s_lo") <= hi))
        counts = range_counts(stored, ["url"], F.col("s_lo"), F.col("s_hi"), slide, weight="c", out="views").where(
            (F.col("_start") >= lo) & (F.col("_start") <= hi))
        flat = counts.select(F.timestamp_seconds("_start").alias("window_start"),
                             F.timestamp_seconds(F.col("_start") + size).alias("window_end"), "url", "views")
        ranked = top_n(flat, ["window_start"], [F.col("views").desc(), F.col("url").asc()], n)
        ranked.select("window_start", "window_end", F.col("rank").cast("int"), "url", "views").write.mode("overwrite").parquet(
            f"{paths['rankings']}/batch={batch_id}")

    run_available(log.writeStream.foreachBatch(step).option("checkpointLocation", run.checkpoint("pages")))
    revisions = read_batches(spark, paths["rankings"], rank_schema)
    last = revisions.withColumn("_last", F.max("batch").over(Window.partitionBy("window_start")))
    return last.where(F.col("batch") == F.col("_last")).select("window_start", "window_end", "rank", "url", "views")


def url_clicks_processing_time_stream(spark: SparkSession, data_dir: str, *, folder: str | None = None, source: str | None = None,
                                      files_per_trigger: int | None = None, finish: bool = True) -> DataFrame:
    """Clicks per user in 10 s windows of the collector's clock.

    A window is written once, when a later click shows that the clock has passed its end.
    """
    run = _run(spark, "url_clicks_processing_time_stream", folder)
    src = run.source("click_arrivals", source or table_path(data_dir, "click_arrivals"), files_per_trigger=files_per_trigger)
    counts = processing_time_counts(drop_markers(ascending_time(src, "arrived_at", "millis"), "et"), F.col("et"))
    out = run.path("output")
    marker = dict(seq=-1, username="", event_time="", arrived_at=FAR_FUTURE_SECONDS * 1_000)
    run.run(counts.writeStream.outputMode("append").format("parquet").option("checkpointLocation", run.checkpoint("windows")),
            out, finish, [("click_arrivals", marker, 86_400_000, "arrived_at")])
    return spark.read.parquet(out)


# ---------------------------------------------------------------- sensor sinks fed by a stream

def sensor_count_upsert_stream(spark: SparkSession, data_dir: str, url: str, *, folder: str | None = None,
                               source: str | None = None, files_per_trigger: int | None = None,
                               table: str = "SENSOR_COUNTS", properties: dict | None = None) -> DataFrame:
    """Readings per sensor kept in a database table as the stream grows.

    The count per id runs in update mode; each micro-batch upserts the changed
    ids' absolute counts, so replaying a batch after a restart writes the same
    values again and nothing is counted twice.
    """
    from tidemark.plans.sensor_sinks import read_counts, upsert_counts

    run = _run(spark, "sensor_count_upsert_stream", folder)
    src = run.source("sensor_readings", source or table_path(data_dir, "sensor_readings"), files_per_trigger=files_per_trigger)
    counts = src.where(~F.col("is_marker")).groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: upsert_counts(batch, url, table, properties)).option("checkpointLocation", run.checkpoint("counts")))
    return read_counts(spark, url, table, properties)


def sensor_latest_upsert_stream(spark: SparkSession, data_dir: str, url: str, *, folder: str | None = None,
                                source: str | None = None, files_per_trigger: int | None = None,
                                table: str = "SENSOR_LATEST", properties: dict | None = None) -> DataFrame:
    """Each sensor's latest reading kept in a database table: one write per id per micro-batch.

    The upsert only replaces a stored row with a later (ts, seq), so any split of
    the input into micro-batches, and any replay, leaves the same table.
    """
    from tidemark.plans.sensor_sinks import upsert_latest
    from tidemark.operators.sinks import jdbc_read

    run = _run(spark, "sensor_latest_upsert_stream", folder)
    src = run.source("sensor_readings", source or table_path(data_dir, "sensor_readings"), files_per_trigger=files_per_trigger)
    live = src.where(~F.col("is_marker")).drop("is_marker")
    run_available(live.writeStream.foreachBatch(lambda batch, _: upsert_latest(batch, url, table, properties))
                  .option("checkpointLocation", run.checkpoint("latest")))
    out = jdbc_read(spark, url, table, properties)
    return out.select(F.col("ID").alias("id"), F.col("TEMPERATURE").alias("temperature"),
                      F.col("TS").alias("ts"), F.col("SEQ").alias("seq"))


def sensor_line_export_stream(spark: SparkSession, data_dir: str, *, folder: str | None = None, source: str | None = None,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Every reading streamed to part files as one CSV line; the file sink's log makes restarts exact."""
    from tidemark.operators.sinks import reading_line

    run = _run(spark, "sensor_line_export_stream", folder)
    src = run.source("sensor_readings", source or table_path(data_dir, "sensor_readings"), files_per_trigger=files_per_trigger)
    lines = src.where(~F.col("is_marker")).select("seq", reading_line().alias("value"))
    out = run.path("lines")
    run_available(lines.writeStream.format("parquet").option("checkpointLocation", run.checkpoint("lines")), out)
    return spark.read.parquet(out)


def running_word_count_stream(spark: SparkSession, data_dir: str, *, folder: str | None = None, source: str | None = None,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Running word counts over documents read as a stream in doc_id order.

    Each micro-batch numbers its words, counts them per word in reading order
    (chunked by documents) and adds the totals of earlier batches, which it
    keeps as one row per word and batch.
    """
    from tidemark.plans.text import running_word_count_of

    run = _run(spark, "running_word_count_stream", folder)
    src = run.source("documents", source or table_path(data_dir, "documents"), files_per_trigger=files_per_trigger)
    out, totals = run.path("output"), run.path("totals")

    def step(batch: DataFrame, batch_id: int) -> None:
        counted = running_word_count_of(batch.where(~F.col("is_marker")).select("doc_id", "text")).cache()
        prev = read_batches(spark, totals, "word string, cnt long").where(F.col("batch") < batch_id)
        carry = prev.groupBy("word").agg(F.sum("cnt").alias("_carry"))
        counted.join(carry, "word", "left").select(
            "doc_id", "position", "word", (F.col("running_cnt") + F.coalesce(F.col("_carry"), F.lit(0))).alias("running_cnt")
        ).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        counted.groupBy("word").agg(F.count(F.lit(1)).alias("cnt")).write.mode("overwrite").parquet(f"{totals}/batch={batch_id}")
        counted.unpersist()

    run_available(src.writeStream.foreachBatch(step).option("checkpointLocation", run.checkpoint("words")))
    return read_batches(spark, out, "doc_id long, position long, word string, running_cnt long").drop("batch")


def sensor_group_apply_stream(spark: SparkSession, data_dir: str, *, folder: str | None = None, source: str | None = None,
                              files_per_trigger: int | None = None, finish: bool = True, window_seconds: int = 60,
                              delay: str = "5 minutes") -> DataFrame:
    """The per-sensor, per-window user function over readings read as a stream.

    Rows of each (sensor, window) are gathered once the watermark closes the
    window (append mode, so a group is bounded by the window), and each
    micro-batch applies the pandas function to the groups it closed.  Re-sent
    readings arrive up to about two minutes late, hence the 5 minute delay.
    """
    from tidemark.plans.sensors import _window_profile

    run = _run(spark, "sensor_group_apply_stream", folder)
    src = run.source("sensor_readings", source or table_path(data_dir, "sensor_readings"), files_per_trigger=files_per_trigger)
    ev = drop_markers(bounded_disorder(src, "ts", delay), "et")
    groups = ev.groupBy(F.window("et", f"{window_seconds} seconds").alias("w"), "id").agg(
        F.collect_list(F.struct("ts", "temperature", "seq")).alias("rows"))
    schema = "id string, window_start timestamp, readings long, median_temperature double, spread double"
    out = run.path("output")

    def apply(batch: DataFrame, batch_id: int) -> None:
        flat = batch.select("id", F.col("w.start").alias("window_start"), F.explode("rows").alias("r")).select(
            "id", "window_start", "r.ts", "r.temperature", "r.seq")
        flat.groupBy("id", "window_start").applyInPandas(_window_profile, schema).write.mode("overwrite").parquet(
            f"{out}/batch={batch_id}")

    marker = dict(id="", ts=FAR_FUTURE_SECONDS, seq=-1)
    run.run(groups.writeStream.outputMode("append").foreachBatch(apply).option("checkpointLocation", run.checkpoint("groups")),
            None, finish, [("sensor_readings", marker, 86_400)])
    return read_batches(spark, out, schema).drop("batch")


def sensor_keyed_process_stream(spark: SparkSession, data_dir: str, *, folder: str | None = None, source: str | None = None,
                                files_per_trigger: int | None = None, finish: bool = True, gap: int = 5,
                                delay: str = "5 minutes") -> DataFrame:
    """Sensors that send nothing for ``gap`` seconds, found while their readings stream in.

    Each sensor's last reading and timer are typed state.  Readings may come
    ``delay`` late; Spark drops those that come later.
    """
    run = _run(spark, "sensor_keyed_process_stream", folder)
    src = run.source("sensor_readings", source or table_path(data_dir, "sensor_readings"), files_per_trigger=files_per_trigger)
    silences = keyed_process_stream(bounded_disorder(src, "ts", delay), ["id"], partial(SilenceWatch, gap=gap), SILENCES, ["ts", "seq"])
    out = run.path("output")
    marker = dict(id="", ts=FAR_FUTURE_SECONDS, seq=-1)
    run.run(silences.writeStream.outputMode("append").format("parquet").option("checkpointLocation", run.checkpoint("silences")),
            out, finish, [("sensor_readings", marker, 86_400)])
    return spark.read.schema(SILENCES).parquet(out)
