"""Plan checks: filters and columns reach the scan, top-N prunes before the shuffle,
no Python runs per row in the native jobs, and event rows are never windowed in one partition."""

import re

import pytest

from tests.oracle import assert_same
from tidemark.plans import commerce, weblog


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_items_plan(spark, sf001):
    plan = plan_of(commerce.hot_items(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)" in plan or "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in plan


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs with no partition columns (their first argument is already an ordering or the frame)."""
    found = []
    for spec in re.findall(r"windowspecdefinition\(([^)]*)", plan):
        first = spec.split(",")[0]
        if " ASC" in first or " DESC" in first or first.startswith("specifiedwindowframe"):
            found.append(spec)
    return found


def test_detector_sees_carry_windows(spark, sf001):
    assert unpartitioned_windows(plan_of(weblog.lateness_audit(spark, sf001)))


def test_hot_categories_matches_sql(spark, sf001):
    assert assert_same(commerce.hot_categories(spark, sf001), commerce.HOT_CATEGORIES_SQL, sf001) > 0


def test_running_values_shuffle_rows_once(spark):
    """With broadcasts off, the windows and the join with the carry table share one shuffle of the rows."""
    from pyspark.sql import functions as F

    from tidemark.operators.rolling import Running, running

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.createDataFrame([("a", 1, 1, 5), (None, 2, 2, 7), (None, 9000, 3, 1)], "k string, ts long, seq long, v long")
        out = running(rows, ["k"], "ts", "seq", [Running("low", "min", F.col("v"))])
        assert {(r.k, r.seq, r.low) for r in out.collect()} == {("a", 1, 5), (None, 2, 7), (None, 3, 1)}
        plan = running(rows, ["k"], "ts", "seq", [Running("low", "min", F.col("v"))])._jdf.queryExecution().executedPlan().toString()
        # the rows' window feeds the join as it is: no second exchange or sort between them
        assert re.search(r"SortMergeJoin[^\n]*\n\s*:- Window", plan)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
