import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidemark.plans import commerce


def test_hot_items_matches_sql(spark, sf001):
    assert assert_same(commerce.hot_items(spark, sf001), commerce.HOT_ITEMS_SQL, sf001) > 0


def test_item_view_counts_matches_sql(spark, sf001):
    assert assert_same(commerce.item_view_counts(spark, sf001), commerce.ITEM_VIEW_COUNTS_SQL, sf001) > 0


def test_hot_items_report_matches_sql(spark, sf001):
    assert assert_same(commerce.hot_items_report(spark, sf001), commerce.HOT_ITEMS_REPORT_SQL, sf001) > 0


def test_unique_visitors_matches_sql(spark, sf001):
    assert assert_same(commerce.unique_visitors(spark, sf001), commerce.UNIQUE_VISITORS_SQL, sf001) > 0


def test_unique_visitors_approx_within_bound(spark, sf001):
    exact = {r.window_start: r.visitors for r in commerce.unique_visitors(spark, sf001).collect()}
    approx = {r.window_start: r.visitors for r in commerce.unique_visitors_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v + 1


def test_clickstream_replay_matches_sql(spark, sf001):
    assert assert_same(commerce.clickstream_topic_replay(spark, sf001), commerce.CLICKSTREAM_CSV_SQL, sf001) > 0


def test_hot_items_sql_form_equals_dataframe_form(spark, sf001):
    from tidemark.sources.tables import read_table

    read_table(spark, sf001, "user_behavior").createOrReplaceTempView("clicks")
    a = commerce.hot_items_sql(spark, "clicks")
    b = commerce.hot_items(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hot_items_ties_and_bounds(spark):
    # item 2 and 1 tie on views; the smaller item id ranks first. A view at
    # exactly a window start belongs to that window.
    rows = [(1, 1, 1, "pv", 3600), (2, 2, 1, "pv", 3600), (3, 3, 1, "PV", 3600), (4, 3, 1, "pv ", 3600)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, ts long")
    out = commerce.hot_items_of(df).where(F.col("window_start") == F.timestamp_seconds(F.lit(3600))).collect()
    assert [(r["rank"], r.item_id, r.views) for r in out] == [(1, 1, 1), (2, 2, 1)]


def test_sweep_and_expansion_give_the_same_window_counts(spark, sf001):
    from tidemark.operators import windows
    from tidemark.sources.tables import read_table

    views = commerce.page_views(read_table(spark, sf001, "user_behavior")).select("item_id", "ts")
    old = windows.SWEEP_MIN_OVERLAP
    try:
        windows.SWEEP_MIN_OVERLAP = 10**9
        a = windows.window_counts(views, ["item_id"], "ts", 3600, 300, out="v")
        windows.SWEEP_MIN_OVERLAP = 1
        b = windows.window_counts(views, ["item_id"], "ts", 3600, 300, out="v")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        windows.SWEEP_MIN_OVERLAP = old


@pytest.mark.parametrize("candidates", [5, 6, 1000])
def test_pruned_ranking_equals_full_ranking(spark, sf001, candidates):
    from tidemark.operators.ranking import pruned_window_top_n, top_n
    from tidemark.sources.tables import read_table

    views = commerce.page_views(read_table(spark, sf001, "user_behavior")).select("item_id", "ts")
    full = top_n(commerce.item_view_counts_of(read_table(spark, sf001, "user_behavior")), ["window_start"],
                 [F.col("views").desc(), F.col("item_id").asc()], 5).select(
        "window_start", "window_end", F.col("rank").cast("int"), "item_id", "views")
    pruned = pruned_window_top_n(views, "item_id", "ts", 3600, 300, 5, candidates=candidates)
    assert full.exceptAll(pruned).count() == 0 and pruned.exceptAll(full).count() == 0


def test_pruning_keeps_ties_at_the_bound(spark):
    from tidemark.operators.ranking import pruned_window_top_n

    # one window: items 1..6 with 5, 4, 3, 2, 1 and 1 views; item 5 and 6 tie at the bound
    rows = [(i, 7200) for i, k in [(1, 5), (2, 4), (3, 3), (4, 2), (5, 1), (6, 1)] for _ in range(k)]
    df = spark.createDataFrame(rows, "item_id long, ts long")
    out = pruned_window_top_n(df, "item_id", "ts", 3600, 3600, 5, candidates=5).collect()
    assert [(r["rank"], r.item_id, r.views) for r in out] == [(1, 1, 5), (2, 2, 4), (3, 3, 3), (4, 4, 2), (5, 5, 1)]


@pytest.mark.parametrize("job", [commerce.item_view_counts, commerce.item_purchase_funnel, commerce.item_viewed_together])
def test_hash_tables_get_small_partitions(spark, sf0001, job):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.unset(key)
    job(spark, sf0001)
    assert spark.conf.get(key) == "8m"
    spark.conf.set(key, "32m")          # a size that the session names stays
    job(spark, sf0001)
    assert spark.conf.get(key) == "32m"
    spark.conf.unset(key)
