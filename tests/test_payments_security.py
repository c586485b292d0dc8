import pytest

from tests.oracle import duck
from tidemark.plans import payments as P
from tidemark.streaming import jobs as J


def reconcile_model(pays, receipts, lower=-3, upper=5):
    """Naive model: each payment in order scans all receipts for the earliest untaken one in range."""
    taken = set()
    out = []
    for p in sorted(pays, key=lambda r: (r[2], r[3])):
        tx, oid, ts, seq = p
        cands = [r for r in receipts if r[0] == tx and r[3] not in taken and ts + lower <= r[2] <= ts + upper]
        if cands:
            r = min(cands, key=lambda r: (r[2], r[3]))
            taken.add(r[3])
            out.append(("matched", tx, oid, seq, r[3]))
        else:
            out.append(("unmatched_pay", tx, oid, seq, None))
    for r in receipts:
        if r[3] not in taken:
            out.append(("unmatched_receipt", r[0], None, None, r[3]))
    return sorted(out, key=str)


def test_reconcile_matches_naive_model(spark, sf001):
    con = duck(sf001)
    pays = con.execute("SELECT tx_id, order_id, ts, seq FROM order_events WHERE event_type = 'pay' AND tx_id <> ''").fetchall()
    recs = con.execute("SELECT tx_id, channel, ts, seq FROM receipts").fetchall()
    by_tx = {}
    for r in recs:
        by_tx.setdefault(r[0], []).append(r)
    want = []
    pays_by_tx = {}
    for p in pays:
        pays_by_tx.setdefault(p[0], []).append(p)
    for tx in set(pays_by_tx) | set(by_tx):
        want.extend(reconcile_model(pays_by_tx.get(tx, []), by_tx.get(tx, [])))
    got = [(r.status, r.tx_id, r.order_id, r.pay_seq, r.receipt_seq) for r in P.tx_reconcile(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {s for s, *_ in got} == {"matched", "unmatched_pay", "unmatched_receipt"}


def test_reconcile_repeats_pair_oldest_first(spark):
    pays = spark.createDataFrame(
        [(1, "pay", "t", 100, 1), (1, "pay", "t", 101, 2)], "order_id long, event_type string, tx_id string, ts long, seq long"
    )
    recs = spark.createDataFrame([("t", "card", 97, 10), ("t", "card", 106, 11), ("t", "card", 90, 12)],
                                 "tx_id string, channel string, ts long, seq long")
    got = sorted((r.status, r.pay_seq, r.receipt_seq) for r in P.reconcile_of(pays, recs).collect())
    # payment 1 takes the receipt exactly 3 s before; payment 2 the one exactly 5 s after
    assert got == [("matched", 1, 10), ("matched", 2, 11), ("unmatched_receipt", None, 12)]


def timer_model(rows, horizon=2, n=2):
    out, t0, fails, last = [], None, 0, None
    for et, ts in rows:
        if t0 is not None and ts >= t0 + horizon:
            if fails >= n:
                out.append((t0, last, fails))
            t0 = None
        if et == "success":
            t0 = None
        elif t0 is None:
            t0, fails, last = ts, 1, ts
        else:
            fails, last = fails + 1, ts
    if t0 is not None and fails >= n:
        out.append((t0, last, fails))
    return out


def write_tables(folder, **tables):
    for name, frame in tables.items():
        frame.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_settlement_keeps_the_pair_of_a_late_payment(spark, tmp_path):
    """Order 1 is paid in time, 2 after 15 minutes with a receipt, 3 in time without one, 4 never."""
    orders = spark.createDataFrame(
        [(1, "create", "", 0, 1), (1, "pay", "a", 60, 2), (2, "create", "", 0, 3), (2, "pay", "b", 1000, 4),
         (3, "create", "", 0, 5), (3, "pay", "c", 899, 6), (4, "create", "", 0, 7)],
        "order_id long, event_type string, tx_id string, ts long, seq long")
    receipts = spark.createDataFrame([("a", "card", 61, 1), ("b", "card", 1005, 2), ("c", "card", 905, 3)], "tx_id string, channel string, ts long, seq long")
    got = P.order_settlement_status(spark, write_tables(tmp_path, order_events=orders, receipts=receipts))
    assert {r.order_id: (r.paid_in_time, r.paying_seq, r.receipt_matched, r.settled) for r in got.collect()} == {
        1: (True, 2, True, True), 2: (False, 4, True, False), 3: (True, 6, False, False), 4: (False, None, False, False)}


@pytest.mark.parametrize("stream", [False, True])
def test_reconciliation_keeps_large_order_ids(spark, tmp_path, stream):
    big = 2**60 + 1
    orders = spark.createDataFrame([(big, "pay", "a", 100, 1), (big + 2, "pay", "b", 100, 2)], "order_id long, event_type string, tx_id string, ts long, seq long")
    receipts = spark.createDataFrame([("a", "card", 101, 1), ("z", "card", 101, 2)], "tx_id string, channel string, ts long, seq long")
    job = J.tx_reconcile_stream if stream else P.tx_reconcile
    got = job(spark, write_tables(tmp_path, order_events=orders, receipts=receipts)).collect()
    assert {(r.status, r.tx_id, r.order_id, r.receipt_seq) for r in got} == {
        ("matched", "a", big, 1), ("unmatched_pay", "b", big + 2, None), ("unmatched_receipt", "z", None, 2)}
