"""Shop clickstream jobs: hot items per sliding window, unique visitors, topic replay.

A page view is a ``user_behavior`` row whose behavior is exactly ``'pv'``; rows
with a null time or behavior are ignored and repeated rows count every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.time import floor_to
from tidemark.operators.ranking import pruned_window_top_n, ranking_report, top_n
from tidemark.operators.sinks import send, topic_messages
from tidemark.operators.windows import tumbling_aggregate, window_counts
from tidemark.session import run_dir, small_tasks
from tidemark.sources.tables import read_table

HOUR = 3600
FIVE_MINUTES = 300


def page_views(user_behavior: DataFrame) -> DataFrame:
    """Rows whose behavior is exactly 'pv' with a known time (case and spaces matter)."""
    return user_behavior.where((F.col("behavior") == "pv") & F.col("ts").isNotNull())


def item_view_counts_of(user_behavior: DataFrame, size: int = HOUR, slide: int = FIVE_MINUTES) -> DataFrame:
    """Views per item and hopping window (each view lies in ``size / slide`` windows)."""
    views = page_views(user_behavior).select("item_id", "ts")
    return window_counts(views, ["item_id"], "ts", size, slide, out="views").select(
        "window_start", "window_end", "item_id", "views"
    )


def hot_items_of(user_behavior: DataFrame, size: int = HOUR, slide: int = FIVE_MINUTES, n: int = 5) -> DataFrame:
    """Top ``n`` items by views per window; ties go to the smaller item id.

    Items whose total views cannot reach a window's ranking are skipped before
    the per-window counts are built (exact; see :func:`pruned_window_top_n`),
    which removes the long tail of rarely viewed items from the big shuffle.
    """
    views = page_views(user_behavior).select("item_id", "ts")
    return pruned_window_top_n(views, "item_id", "ts", size, slide, n, out="views")


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """View count of every item in every 1 h window sliding by 5 min."""
    small_tasks(spark)
    return item_view_counts_of(read_table(spark, data_dir, "user_behavior"))


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most viewed items in every 1 h window sliding by 5 min."""
    return hot_items_of(read_table(spark, data_dir, "user_behavior"))


# The same ranking in SQL over a registered view of the clickstream.  Hopping
# windows come from Spark's window() (12 windows per view for 1 h / 5 min).
HOT_ITEMS_SPARK_SQL = """
SELECT window_start, window_end, CAST(rn AS INT) AS rank, item_id, views
FROM (
  SELECT window_start, window_end, item_id, views,
         row_number() OVER (PARTITION BY window_start ORDER BY views DESC, item_id ASC) AS rn
  FROM (
    SELECT w.start AS window_start, w.end AS window_end, item_id, count(*) AS views
    FROM (
      SELECT item_id, window(timestamp_seconds(ts), '{size} seconds', '{slide} seconds') AS w
      FROM {view}
      WHERE behavior = 'pv' AND ts IS NOT NULL
    )
    GROUP BY w.start, w.end, item_id
  )
)
WHERE rn <= {n}
"""


def hot_items_sql(spark: SparkSession, view: str, size: int = HOUR, slide: int = FIVE_MINUTES, n: int = 5) -> DataFrame:
    """The hot-items ranking as a SQL query over a registered view of the clickstream."""
    return spark.sql(HOT_ITEMS_SPARK_SQL.format(view=view, size=size, slide=slide, n=n))


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text report per window: 'window end: ...' then 'No<rank>: item_id=<id> views=<n>' lines."""
    ranked = hot_items(spark, data_dir)
    line = F.format_string("No%d: item_id=%d views=%d", F.col("rank"), F.col("item_id"), F.col("views"))
    return ranking_report(ranked, "window_end", "rank", line)


def unique_visitors_of(user_behavior: DataFrame, size: int = HOUR) -> DataFrame:
    """Exact distinct viewing users per tumbling window.

    Spark plans the distinct count as two aggregations (per window and user, then
    per window), so no window's user set is gathered in one place.
    """
    views = page_views(user_behavior).select("user_id", "ts")
    return tumbling_aggregate(
        views, [], "ts", size, [F.count_distinct("user_id").alias("visitors")]
    ).select("window_start", "window_end", "visitors")


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct users with a page view in each UTC hour."""
    return unique_visitors_of(read_table(spark, data_dir, "user_behavior"))


def unique_visitors_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct viewing users per UTC hour with a HyperLogLog++ sketch.

    Sketches merge map-side, so each hour costs a fixed few kilobytes however
    many users it has; ``rsd`` is the relative standard deviation.
    """
    views = page_views(read_table(spark, data_dir, "user_behavior")).select("user_id", "ts")
    return tumbling_aggregate(
        views, [], "ts", HOUR, [F.approx_count_distinct("user_id", rsd).alias("visitors")]
    ).select("window_start", "window_end", "visitors")


def clickstream_csv(user_behavior: DataFrame) -> DataFrame:
    """Each clickstream row as one unquoted CSV line (null fields empty), the topic message value."""
    fields = ["user_id", "item_id", "category_id", "behavior", "ts"]
    return user_behavior.select(
        F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in fields]).alias("value")
    )


def clickstream_topic_replay(spark: SparkSession, data_dir: str, topic: str = "clickstream", servers: str | None = None) -> DataFrame:
    """Publish the clickstream as CSV messages, the feed of the streaming ranking; returns the messages.

    Without ``servers`` the topic is a fresh folder of the shared folder.
    """
    lines, folder = clickstream_csv(read_table(spark, data_dir, "user_behavior")), run_dir(spark, "clickstream_topic_replay")
    send(topic_messages(lines, F.col("value")), topic, servers, folder)
    return lines if servers else spark.read.schema("value string").parquet(f"{folder}/{topic}")


def viewed_together_of(user_behavior: DataFrame, n: int = 5) -> DataFrame:
    """Per item, the ``n`` other items that the most (user, UTC hour) pairs hold together with it.

    Each pair of items is counted once, smaller id first, and mirrored after
    counting, which halves what the join hands on.  Rows of one user and hour
    meet in a plain join, so adaptive execution can split an overactive user.
    """
    seen = page_views(user_behavior).select("user_id", floor_to("ts", HOUR).alias("hour"), "item_id").distinct()
    other = seen.withColumnRenamed("item_id", "other_item_id")
    pairs = seen.join(other, ["user_id", "hour"]).where(F.col("item_id") < F.col("other_item_id"))
    counts = pairs.groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("times"))
    both = counts.select("item_id", "other_item_id", "times").union(counts.select("other_item_id", "item_id", "times"))
    ranked = top_n(both, ["item_id"], [F.col("times").desc(), F.col("other_item_id").asc()], n)
    return ranked.select("item_id", F.col("rank").cast("int"), "other_item_id", "times")


def item_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'also viewed' list: five companions of every item."""
    small_tasks(spark)
    return viewed_together_of(read_table(spark, data_dir, "user_behavior"))


def purchase_funnel_of(user_behavior: DataFrame) -> DataFrame:
    """Per item: users who viewed it, then put it in the cart, then bought it.

    A user and item need only the first view, the first cart from then on and
    the last purchase, so no history of a user is gathered.
    """
    steps = user_behavior.where(F.col("behavior").isin("pv", "cart", "buy") & F.col("ts").isNotNull())
    key, when = ["user_id", "item_id"], lambda b: F.when(F.col("behavior") == b, F.col("ts"))
    users = steps.groupBy(*key).agg(F.min(when("pv")).alias("viewed"), F.max(when("buy")).alias("bought"))
    carts = steps.where(F.col("behavior") == "cart").select(*key, F.col("ts").alias("cart")).distinct()
    reached = users.where(F.col("viewed").isNotNull()).join(carts, key, "left").groupBy(*key).agg(
        F.min(F.when(F.col("cart") >= F.col("viewed"), F.col("cart"))).alias("carted"), F.max("bought").alias("bought"))
    return reached.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count("carted").alias("carters"),
        F.count_if(F.col("bought") >= F.col("carted")).alias("buyers"))


def item_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers, carters and buyers of every viewed item."""
    small_tasks(spark)
    return purchase_funnel_of(read_table(spark, data_dir, "user_behavior"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the jobs above return; tests compare the Spark results with it.
ITEM_VIEWED_TOGETHER_SQL = """
WITH v AS (SELECT DISTINCT user_id, ts // 3600 AS h, item_id FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL),
p AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS times
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.h = b.h AND a.item_id <> b.item_id GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY times DESC, other_item_id) AS INTEGER) AS rank,
       other_item_id, times
FROM p QUALIFY rank <= 5
"""

ITEM_PURCHASE_FUNNEL_SQL = """
WITH b AS (SELECT user_id, item_id, behavior, ts FROM user_behavior WHERE ts IS NOT NULL),
v AS (SELECT user_id, item_id, min(ts) AS t FROM b WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT user_id, item_id, min(b.ts) AS t FROM b JOIN v USING (user_id, item_id) WHERE behavior = 'cart' AND b.ts >= v.t GROUP BY ALL),
p AS (SELECT DISTINCT user_id, item_id FROM b JOIN c USING (user_id, item_id) WHERE behavior = 'buy' AND b.ts >= c.t)
SELECT v.item_id, count(*) AS viewers, count(c.t) AS carters, count(p.user_id) AS buyers
FROM v LEFT JOIN c USING (user_id, item_id) LEFT JOIN p USING (user_id, item_id) GROUP BY v.item_id
"""

HOT_ITEMS_SQL = """
WITH v AS (SELECT item_id, ts FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL),
w AS (SELECT ts - ts % 300 - k * 300 AS ws, item_id FROM v, range(12) r(k)),
c AS (SELECT ws, item_id, count(*) AS views FROM w GROUP BY ws, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, item_id) AS rn FROM c)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       CAST(rn AS INTEGER) AS rank, item_id, views
FROM r WHERE rn <= 5
"""

ITEM_VIEW_COUNTS_SQL = """
WITH v AS (SELECT item_id, ts FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL),
w AS (SELECT ts - ts % 300 - k * 300 AS ws, item_id FROM v, range(12) r(k))
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       item_id, count(*) AS views
FROM w GROUP BY ws, item_id
"""

HOT_ITEMS_REPORT_SQL = """
WITH v AS (SELECT item_id, ts FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL),
w AS (SELECT ts - ts % 300 - k * 300 AS ws, item_id FROM v, range(12) r(k)),
c AS (SELECT ws, item_id, count(*) AS views FROM w GROUP BY ws, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, item_id) AS rn FROM c)
SELECT make_timestamp((ws + 3600) * 1000000) AS window_end,
       'window end: ' || strftime(make_timestamp((ws + 3600) * 1000000), '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('No' || rn || ': item_id=' || item_id || ' views=' || views, chr(10) ORDER BY rn) AS report
FROM r WHERE rn <= 5 GROUP BY ws
"""

UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start,
       make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS visitors
FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL
GROUP BY ts - ts % 3600
"""

CLICKSTREAM_CSV_SQL = """
SELECT coalesce(CAST(user_id AS VARCHAR), '') || ',' || coalesce(CAST(item_id AS VARCHAR), '') || ',' ||
       coalesce(CAST(category_id AS VARCHAR), '') || ',' || coalesce(behavior, '') || ',' ||
       coalesce(CAST(ts AS VARCHAR), '') AS value
FROM user_behavior
"""


def hot_categories(spark: SparkSession, data_dir: str, size: int = HOUR, slide: int = FIVE_MINUTES, n: int = 3) -> DataFrame:
    """The three most viewed categories per 1 h window sliding by 5 min (ties by smaller category id).

    The category-level companion of the hot-items ranking; views without a
    category are left out.
    """
    views = page_views(read_table(spark, data_dir, "user_behavior")).where(F.col("category_id").isNotNull())
    counts = window_counts(views.select("category_id", "ts"), ["category_id"], "ts", size, slide, out="views")
    ranked = top_n(counts, ["window_start"], [F.col("views").desc(), F.col("category_id").asc()], n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "category_id", "views")


HOT_CATEGORIES_SQL = """
WITH v AS (SELECT category_id, ts FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL AND category_id IS NOT NULL),
w AS (SELECT ts - ts % 300 - k * 300 AS ws, category_id FROM v, range(12) r(k)),
c AS (SELECT ws, category_id, count(*) AS views FROM w GROUP BY ws, category_id),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, category_id) AS rn FROM c)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       CAST(rn AS INTEGER) AS rank, category_id, views
FROM r WHERE rn <= 3
"""
