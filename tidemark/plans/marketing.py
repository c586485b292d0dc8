"""App marketing and ad jobs: channel statistics, the daily funnel and ad-click fraud capping.

Ad clicks are capped per (user, ad) and local calendar day in UTC+08:00: the
first ten pass, the eleventh raises one blacklist warning, the rest are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.functions.time import local_date, utc_date
from tidemark.operators.detect import click_quota
from tidemark.operators.windows import window_counts
from tidemark.sources.tables import read_table

# The fraud cap: clicks allowed per user, ad and local day, the zone of that
# day, and the exact warning text the blacklist carries.
CLICK_LIMIT = 10
LOCAL_ZONE = "+08:00"
WARNING_TEXT = "Click ad over 10 times today."


def channel_stats_of(app_events: DataFrame, size_ms: int = 3_600_000, slide_ms: int = 5_000) -> DataFrame:
    """Rows per (window, channel, behavior), excluding behavior exactly 'uninstall'.

    Each row lies in ``size / slide`` windows (720 for 1 h / 5 s); counts are taken
    per 5 s pane first, then expanded, so the expansion cost follows the number of
    non-empty panes rather than the number of events.
    """
    kept = app_events.where(F.col("behavior") != "uninstall").select("channel", "behavior", "ts")
    out = window_counts(kept, ["channel", "behavior"], F.col("ts") * 1000, size_ms * 1000, slide_ms * 1000,
                        unit="micros", out="events")
    return out.select("window_start", "window_end", "channel", "behavior", "events")


def app_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """App marketing counts per channel and behavior, 1 h windows sliding by 5 s."""
    return channel_stats_of(read_table(spark, data_dir, "app_events"))


def app_behavior_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily funnel per channel: views, downloads, installs, uninstalls and all events per UTC day."""
    ev = read_table(spark, data_dir, "app_events")
    day = utc_date(F.floor(F.col("ts") / 1000)).alias("day")
    b = F.col("behavior")
    return ev.groupBy(day, "channel").agg(
        F.count_if(b == "view").alias("views"),
        F.count_if(b == "download").alias("downloads"),
        F.count_if(b == "install").alias("installs"),
        F.count_if(b == "uninstall").alias("uninstalls"),
        F.count(F.lit(1)).alias("events"),
    )


def install_retention_of(app_events: DataFrame) -> DataFrame:
    """Per install day and channel, users still active ``days_after`` days later.

    A user belongs to the day and channel of their earliest 'install' (of equal
    times the smallest channel, null last) and is active on a day with any
    event but 'uninstall'.  Events shrink to one row per user and day first.
    """
    day = utc_date(F.floor(F.col("ts") / 1000))
    install = F.when(F.col("behavior") == "install",
                     F.struct("ts", F.col("channel").isNull().alias("unnamed"), "channel", day.alias("day")))
    days = app_events.where(F.col("ts").isNotNull()).groupBy("user_id", day.alias("day")).agg(
        F.min(install).alias("install"), F.max(~F.col("behavior").eqNullSafe("uninstall")).alias("active"))
    users = days.withColumn("first", F.min("install").over(Window.partitionBy("user_id")))
    age = F.date_diff("day", "first.day")
    active = users.where(F.col("active") & (age >= 0)).groupBy(
        F.col("first.day").alias("cohort_day"), F.col("first.channel").alias("channel"), age.alias("days_after")
    ).agg(F.count(F.lit(1)).alias("active"))
    # everyone is active on the day they install
    installed = F.max(F.when(F.col("days_after") == 0, F.col("active"))).over(Window.partitionBy("cohort_day", "channel"))
    return active.select("cohort_day", "channel", "days_after", installed.alias("installed"), "active")


def app_install_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a day's new users per channel came back on each later day."""
    return install_retention_of(read_table(spark, data_dir, "app_events"))


def capped_clicks_of(ad_clicks: DataFrame, limit: int = CLICK_LIMIT, zone: str = LOCAL_ZONE) -> DataFrame:
    """Clicks tagged 'pass' (first ``limit`` per user, ad and local day) or 'warn' (the next one)."""
    return click_quota(ad_clicks, ["user_id", "ad_id"], local_date("ts", zone), ["ts", "seq"], limit)


def ad_clicks_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click stream after the fraud cap, columns unchanged."""
    tagged = capped_clicks_of(read_table(spark, data_dir, "ad_clicks"))
    return tagged.where(F.col("status") == "pass").select("user_id", "ad_id", "province", "city", "ts", "seq")


def blacklist_of(tagged: DataFrame) -> DataFrame:
    """The side output of the cap: one warning per user, ad and local day past the limit."""
    return tagged.where(F.col("status") == "warn").select(
        "user_id", "ad_id", "day", F.timestamp_seconds("ts").alias("ts"), F.lit(WARNING_TEXT).alias("message")
    )


def ad_click_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn once per user, ad and local day when the user clicks the ad more than ten times."""
    return blacklist_of(capped_clicks_of(read_table(spark, data_dir, "ad_clicks")))


def clicks_by_province_of(passing: DataFrame, size: int = 86_400, slide: int = 3_600) -> DataFrame:
    """Passing clicks per province in 1 day windows sliding by 1 h (24 windows per click)."""
    return window_counts(passing, ["province"], "ts", size, slide, out="clicks").select(
        "window_start", "window_end", "province", "clicks"
    )


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad clicks per province, 1 day windows sliding by 1 h, counted after the fraud cap."""
    tagged = capped_clicks_of(read_table(spark, data_dir, "ad_clicks"))
    return clicks_by_province_of(tagged.where(F.col("status") == "pass"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.
APP_CHANNEL_STATS_SQL = """
WITH k AS (SELECT channel, behavior, ts // 1000 AS s FROM app_events WHERE behavior <> 'uninstall'),
w AS (SELECT channel, behavior, s - s % 5 - i * 5 AS ws FROM k, range(720) r(i))
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       channel, behavior, count(*) AS events
FROM w GROUP BY ws, channel, behavior
"""

APP_BEHAVIOR_DAILY_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, channel,
       count(*) FILTER (WHERE behavior = 'view') AS views,
       count(*) FILTER (WHERE behavior = 'download') AS downloads,
       count(*) FILTER (WHERE behavior = 'install') AS installs,
       count(*) FILTER (WHERE behavior = 'uninstall') AS uninstalls,
       count(*) AS events
FROM app_events GROUP BY 1, 2
"""

_RANKED_CLICKS = """
WITH r AS (
  SELECT *, CAST(make_timestamp((ts + 8 * 3600) * 1000000) AS DATE) AS day,
         row_number() OVER (PARTITION BY user_id, ad_id, CAST(make_timestamp((ts + 8 * 3600) * 1000000) AS DATE)
                            ORDER BY ts, seq) AS n
  FROM ad_clicks)
"""

AD_CLICKS_CAPPED_SQL = _RANKED_CLICKS + """
SELECT user_id, ad_id, province, city, ts, seq FROM r WHERE n <= 10
"""

AD_CLICK_BLACKLIST_SQL = _RANKED_CLICKS + """
SELECT user_id, ad_id, day, make_timestamp(ts * 1000000) AS ts, 'Click ad over 10 times today.' AS message
FROM r WHERE n = 11
"""

AD_CLICKS_BY_PROVINCE_SQL = _RANKED_CLICKS + """
, w AS (SELECT province, ts - ts % 3600 - i * 3600 AS ws FROM r, range(24) g(i) WHERE n <= 10)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 86400) * 1000000) AS window_end,
       province, count(*) AS clicks
FROM w GROUP BY ws, province
"""

APP_INSTALL_RETENTION_SQL = """
WITH e AS (SELECT *, CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM app_events),
c AS (SELECT user_id, day AS cohort_day, channel FROM e WHERE behavior = 'install'
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, channel NULLS LAST) = 1),
a AS (SELECT DISTINCT user_id, day FROM e WHERE behavior IS DISTINCT FROM 'uninstall'),
n AS (SELECT cohort_day, channel, count(*) AS installed FROM c GROUP BY ALL)
SELECT c.cohort_day, c.channel, CAST(a.day - c.cohort_day AS INTEGER) AS days_after, any_value(n.installed) AS installed, count(*) AS active
FROM c JOIN a ON a.user_id = c.user_id AND a.day >= c.cohort_day
JOIN n ON n.cohort_day = c.cohort_day AND n.channel IS NOT DISTINCT FROM c.channel
GROUP BY ALL
"""
