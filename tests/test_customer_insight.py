"""Jobs on how users move, return, buy and are attacked, held against SQL or a plain model."""

import datetime as dt
import os
from collections import Counter

import pytest
from tidemark.plans import commerce


def test_funnel_keeps_the_order_of_steps(spark):
    rows = [(1, "pv", 5), (1, "cart", 5), (1, "buy", 5),           # equal times are in order
            (2, "cart", 1), (2, "pv", 2), (2, "buy", 3),           # the cart came before the view
            (3, "pv", 1), (3, "buy", 2), (3, "cart", 3),           # the purchase came before the cart
            (4, "buy", 1), (5, "pv", None)]
    df = spark.createDataFrame([(u, 7, b, t) for u, b, t in rows], "user_id long, item_id long, behavior string, ts long")
    assert [tuple(r) for r in commerce.purchase_funnel_of(df).collect()] == [(7, 3, 2, 1)]


def clusters(fails: set[tuple[str, str]]) -> set[tuple]:
    """Merge accounts that share an address until nothing changes."""
    label = {user: user for user, _ in fails}
    while True:
        low = {}
        for user, ip in fails:
            low[ip] = min(low.get(ip, label[user]), label[user])
        new = {user: min(low[ip] for u, ip in fails if u == user) for user in label}
        if new == label:
            sizes, ips = Counter(label.values()), Counter(user for user, _ in fails)
            return {(user, c, sizes[c], ips[user]) for user, c in label.items()}
        label = new
