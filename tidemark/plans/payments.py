"""Payment jobs: order payment timeouts, payment/receipt joins and reconciliation, settlement.

Payments are ``order_events`` rows with event_type exactly 'pay' and a
non-empty transaction id; receipts come from the payment provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.functions.time import hour_start
from tidemark.operators.detect import followed_by
from tidemark.operators.joins import interval_join, reconcile
from tidemark.sources.tables import read_table

PAY_WINDOW = 900
RECEIPT_LOWER = -3
RECEIPT_UPPER = 5


def payments_of(order_events: DataFrame) -> DataFrame:
    return order_events.where((F.col("event_type") == "pay") & (F.col("tx_id") != ""))


def pay_timeout_of(order_events: DataFrame, within: int = PAY_WINDOW) -> DataFrame:
    """Per create row: 'paid' when the order's first later 'pay' comes less than ``within`` s after, else 'timeout'."""
    out = followed_by(
        order_events, ["order_id"], "ts", "seq",
        F.col("event_type") == "create", F.col("event_type") == "pay", ["seq", "tx_id"], within,
    )
    return out.select(
        "order_id",
        F.col("seq").alias("create_seq"),
        F.timestamp_seconds("ts").alias("create_ts"),
        F.when(F.col("status") == "matched", "paid").otherwise("timeout").alias("status"),
        F.timestamp_seconds("end_ts").alias("pay_ts"),
        F.col("end_tx_id").alias("tx_id"),
        F.when(F.col("status") == "timeout", F.timestamp_seconds("deadline")).alias("timeout_ts"),
        F.col("pair_seq").alias("paying_seq"),
    )


def order_pay_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every created order, whether it was paid within 15 minutes or timed out.

    Timed-out orders form the side output: ``status = 'timeout'``.
    """
    return pay_timeout_of(read_table(spark, data_dir, "order_events")).drop("paying_seq")


def tx_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment/receipt pair of one transaction id with the receipt from 3 s before to 5 s after."""
    pays = payments_of(read_table(spark, data_dir, "order_events")).select("tx_id", "order_id", "ts", "seq").alias("p")
    rec = read_table(spark, data_dir, "receipts").select("tx_id", "channel", "ts", "seq").alias("r")
    joined = interval_join(pays, rec, ["tx_id"], "ts", "ts", RECEIPT_LOWER, RECEIPT_UPPER)
    return joined.select(
        F.col("p.tx_id").alias("tx_id"), F.col("p.order_id").alias("order_id"), F.col("p.seq").alias("pay_seq"),
        F.timestamp_seconds("p.ts").alias("pay_ts"), F.col("r.seq").alias("receipt_seq"),
        F.timestamp_seconds("r.ts").alias("receipt_ts"), F.col("r.channel").alias("channel"),
    )


def reconcile_of(order_events: DataFrame, receipts: DataFrame) -> DataFrame:
    return reconcile_payments(payments_of(order_events), receipts)


def reconcile_payments(pays: DataFrame, receipts: DataFrame) -> DataFrame:
    raw = reconcile(pays, receipts, RECEIPT_LOWER, RECEIPT_UPPER)
    return raw.select(
        "status", "tx_id", "order_id", "pay_seq", F.timestamp_seconds("pay_ts").alias("pay_ts"),
        "receipt_seq", F.timestamp_seconds("receipt_ts").alias("receipt_ts"), "channel",
    )


def tx_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs, unmatched payments and unmatched receipts (three outputs by ``status``)."""
    return reconcile_of(read_table(spark, data_dir, "order_events"), read_table(spark, data_dir, "receipts"))


def order_settlement_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per created order: paid in time, and whether that payment was confirmed by a matched receipt."""
    orders = read_table(spark, data_dir, "order_events")
    timeouts = pay_timeout_of(orders)
    earliest = timeouts.withColumn(
        "_k", F.row_number().over(Window.partitionBy("order_id").orderBy("create_ts", "create_seq"))
    ).where(F.col("_k") == 1)
    matched = reconcile_of(orders, read_table(spark, data_dir, "receipts")).where(F.col("status") == "matched").select(
        F.col("pay_seq").alias("_pay_seq"), F.lit(True).alias("_matched")
    )
    out = earliest.join(matched, F.col("paying_seq") == F.col("_pay_seq"), "left")
    paid = F.col("status") == "paid"
    confirmed = F.coalesce(F.col("_matched"), F.lit(False))
    return out.select(
        "order_id", "create_ts", paid.alias("paid_in_time"), F.col("paying_seq").alias("paying_seq"),
        confirmed.alias("receipt_matched"), (paid & confirmed).alias("settled"),
    )


def unpaid_orders_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders created per UTC hour and how many of them timed out unpaid."""
    t = order_pay_timeout(spark, data_dir)
    return t.groupBy(hour_start(F.unix_seconds("create_ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("created"),
        F.count_if(F.col("status") == "timeout").alias("timed_out"),
    ).withColumn("timeout_rate", F.col("timed_out") / F.col("created"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.
_PAY_TIMEOUT_BASE = """
WITH o AS (
  SELECT *, min(CASE WHEN event_type = 'pay' THEN {'t': ts, 's': seq, 'tx': tx_id} END)
            OVER (PARTITION BY order_id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt
  FROM order_events),
c AS (SELECT order_id, seq, ts, nxt, nxt IS NOT NULL AND nxt.t - ts < 900 AS paid FROM o WHERE event_type = 'create')
"""

ORDER_PAY_TIMEOUT_SQL = _PAY_TIMEOUT_BASE + """
SELECT order_id, seq AS create_seq, make_timestamp(ts * 1000000) AS create_ts,
       CASE WHEN paid THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN paid THEN make_timestamp(nxt.t * 1000000) END AS pay_ts,
       CASE WHEN paid THEN nxt.tx END AS tx_id,
       CASE WHEN NOT paid THEN make_timestamp((ts + 900) * 1000000) END AS timeout_ts
FROM c
"""

UNPAID_ORDERS_HOURLY_SQL = _PAY_TIMEOUT_BASE + """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS hour_start, count(*) AS created,
       count(*) FILTER (WHERE NOT paid) AS timed_out,
       CAST(count(*) FILTER (WHERE NOT paid) AS DOUBLE) / count(*) AS timeout_rate
FROM c GROUP BY ts - ts % 3600
"""

TX_INTERVAL_JOIN_SQL = """
SELECT p.tx_id, p.order_id, p.seq AS pay_seq, make_timestamp(p.ts * 1000000) AS pay_ts,
       r.seq AS receipt_seq, make_timestamp(r.ts * 1000000) AS receipt_ts, r.channel
FROM order_events p JOIN receipts r
  ON p.tx_id = r.tx_id AND r.ts BETWEEN p.ts - 3 AND p.ts + 5
WHERE p.event_type = 'pay' AND p.tx_id <> ''
"""
