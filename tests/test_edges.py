"""Edge cases: empty inputs and exact bounds."""

from pyspark.sql import functions as F
from tidemark.plans import  payments

UB = "user_id long, item_id long, category_id int, behavior string, ts long"
ORDERS = "order_id long, event_type string, tx_id string, ts long, seq long"
RECEIPTS = "tx_id string, channel string, ts long, seq long"
LOGINS = "user_id string, ip string, event_type string, ts long, seq long"
READINGS = "id string, ts long, temperature double, seq long"
CLICKS = "user_id string, ad_id string, province string, city string, ts long, seq long"


def test_payment_exactly_at_the_deadline_times_out(spark):
    rows = [(1, "create", "", 1000, 1), (1, "pay", "t1", 1900, 2),
            (2, "create", "", 1000, 3), (2, "pay", "t2", 1899, 4),
            (3, "pay", "t3", 500, 5)]
    out = {r.order_id: (r.status, r.tx_id) for r in payments.pay_timeout_of(spark.createDataFrame(rows, ORDERS)).collect()}
    assert out == {1: ("timeout", None), 2: ("paid", "t2")}


def test_null_keys_keep_their_running_values_across_chunks(spark):
    from tidemark.operators.rolling import Running, previous_row, running

    rows = [(None, 0, 5.0, 1), (None, 7200, 3.0, 2), (None, 14400, 4.0, 3), ("a", 0, 1.0, 4)]
    df = spark.createDataFrame(rows, "k string, ts long, v double, seq long")
    run = {r.seq: r.m for r in running(df, ["k"], "ts", "seq", [Running("m", "min", F.col("v"))], chunk=3600).collect()}
    assert run == {1: 5.0, 2: 3.0, 3: 3.0, 4: 1.0}
    prev = {r.seq: r.prev_seq for r in previous_row(df, ["k"], "ts", "seq", ["seq"], chunk=3600).collect()}
    assert prev == {1: None, 2: 1, 3: 2, 4: None}
