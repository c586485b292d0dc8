"""Joins of two event streams: interval joins and one-to-one reconciliation."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, functions as F

from tidemark.operators.process import keyed_scan


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str,
                  lower: int, upper: int) -> DataFrame:
    """Every pair with equal keys and ``left_ts + lower <= right_ts <= left_ts + upper`` (bounds included).

    An equi-join on the keys with a range condition; Spark co-partitions both
    sides on the keys and adaptive execution splits skewed key partitions.
    """
    cond = [left[k] == right[k] for k in keys] + [
        right[right_ts] >= left[left_ts] + lower,
        right[right_ts] <= left[left_ts] + upper,
    ]
    return left.join(right, on=cond, how="inner")


class GreedyMatch:
    """One-to-one matching of one key's payments and receipts.

    Payments in ``(ts, seq)`` order each take the earliest untaken receipt with
    ``pay_ts + lower <= receipt_ts <= pay_ts + upper``.  Because every window has
    the same width, a receipt too early for one payment is too early for all
    later ones, so a single merge pass is exact.
    """

    def __init__(self, key: tuple, lower: int, upper: int):
        self.key = key[0]
        self.lower = lower
        self.upper = upper
        self.pays: list = []
        self.receipts: list = []

    def process(self, row):
        if row.side == "pay":
            self.pays.append((int(row.ts), int(row.seq), row.order_id))
        else:
            self.receipts.append((int(row.ts), int(row.seq), row.channel))
        return ()

    def finish(self):
        out = []
        pays = sorted(self.pays)
        rec = sorted(self.receipts)
        j = 0
        for p_ts, p_seq, order_id in pays:
            while j < len(rec) and rec[j][0] < p_ts + self.lower:
                out.append(("unmatched_receipt", self.key, None, None, None, rec[j][1], rec[j][0], rec[j][2]))
                j += 1
            if j < len(rec) and rec[j][0] <= p_ts + self.upper:
                out.append(("matched", self.key, int(order_id), p_seq, p_ts, rec[j][1], rec[j][0], rec[j][2]))
                j += 1
            else:
                out.append(("unmatched_pay", self.key, int(order_id), p_seq, p_ts, None, None, None))
        for r_ts, r_seq, channel in rec[j:]:
            out.append(("unmatched_receipt", self.key, None, None, None, r_seq, r_ts, channel))
        return out


RECONCILE_SCHEMA = (
    "status string, tx_id string, order_id long, pay_seq long, pay_ts long, receipt_seq long, receipt_ts long, channel string"
)


def reconcile(pays: DataFrame, receipts: DataFrame, lower: int = -3, upper: int = 5) -> DataFrame:
    """Match payments (tx_id, order_id, ts, seq) with receipts (tx_id, channel, ts, seq) one to one.

    Returns one row per matched pair, unmatched payment or unmatched receipt with
    ``status`` ``matched`` / ``unmatched_pay`` / ``unmatched_receipt``; times are
    epoch seconds.  Receipts carry 0 as order id on the way, so that the column stays
    an integer in Python and large ids stay exact.  Both sides are tagged and unioned, hash-partitioned by
    transaction id and merged per id.
    """
    tagged = pays.select(
        "tx_id", F.lit("pay").alias("side"), "ts", "seq", "order_id", F.lit(None).cast("string").alias("channel")
    ).unionByName(
        receipts.select(
            "tx_id", F.lit("receipt").alias("side"), "ts", "seq", F.lit(0).cast("long").alias("order_id"), "channel"
        )
    )
    return keyed_scan(tagged, ["tx_id"], ["ts", "seq"], lambda key: GreedyMatch(key, lower, upper), RECONCILE_SCHEMA)
