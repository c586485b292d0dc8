"""Web log jobs: ingest, hot pages with late data, lateness audit, hourly page views.

Arrival order is ``line_no``.  The watermark a request meets is the largest
event time among earlier well-formed, non-asset lines, minus a 1 s delay; a
window [start, start + 10 min) stays open for 60 s of lateness after its end.
That running maximum follows arrival order over the whole log, so it is
computed chunk by chunk of line numbers (a carry per chunk), never in a single
unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.functions.time import hour_start
from tidemark.operators.ranking import ranking_report, top_n
from tidemark.operators.rolling import Running, running
from tidemark.operators.windows import range_counts
from tidemark.sources.tables import read_table
from tidemark.sources.text import parse_access_log

# URL endings treated as static assets (case-sensitive, checked on the whole url).
STATIC_EXTENSIONS = (".css", ".js", ".ico", ".png", ".gif", ".svg", ".html", ".ttf", ".jpg")

SIZE = 600
SLIDE = 5
DELAY = 1
LATENESS = 60
TOP = 3
LINE_CHUNK = 100_000


STATIC_ASSET_PATTERN = r"\.(" + "|".join(e.lstrip(".") for e in STATIC_EXTENSIONS) + r")\z"


def is_static_asset(url: Column) -> Column:
    r"""True when the url ends with a static-asset extension (case-sensitive).

    One anchored regex (``\z`` is the very end of the text) rather than one
    suffix test per extension: filters pushed onto the parser would otherwise
    repeat the line split for every test.
    """
    return url.rlike(STATIC_ASSET_PATTERN)


def exclude_static_assets(df: DataFrame, url: str = "url") -> DataFrame:
    """Drop requests whose url ends with a static-asset extension ('/a.css?v=1' is kept)."""
    return df.where(~is_static_asset(F.col(url)))


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line as a typed request ('ok') or a rejected line with only its line number."""
    parsed = parse_access_log(read_table(spark, data_dir, "access_log"))
    return parsed.select("line_no", "ip", "user_id", "ts", "method", "url", "status")


def ingest_access_log_to_tables(spark: SparkSession, data_dir: str, accepted_path: str, quarantine_path: str | None) -> None:
    """Write parsed requests to ``accepted_path`` and rejected lines, unchanged, to ``quarantine_path``.

    Without a quarantine path the first rejected line fails the job.
    """
    from tidemark.session import cut_lineage

    log = read_table(spark, data_dir, "access_log")
    parsed = parse_access_log(log, quarantine=quarantine_path is not None).select(
        "line_no", "ip", "user_id", "ts", "method", "url", "status")
    parsed = cut_lineage(parsed)
    parsed.where(F.col("status") == "ok").drop("status").write.mode("overwrite").parquet(accepted_path)
    if quarantine_path is not None:
        rejected = parsed.where(F.col("status") == "rejected").select("line_no")
        log.join(rejected, "line_no", "left_semi").write.mode("overwrite").parquet(quarantine_path)


def requests_with_watermark(log: DataFrame, delay: int = DELAY, chunk: int = LINE_CHUNK) -> DataFrame:
    """Well-formed non-asset lines with ``M``: the largest event time on strictly earlier such lines.

    Also adds ``wm`` (``M - delay``) in epoch seconds and ``t`` (the line's own time).
    """
    parsed = parse_access_log(log).where(F.col("status") == "ok")
    non_asset = exclude_static_assets(parsed).withColumn("t", F.unix_seconds("ts"))
    with_m = running(non_asset, [], "line_no", "line_no", [Running("M", "max", F.col("t"))], chunk=chunk, exclusive=True)
    return with_m.withColumn("wm", F.col("M") - delay)


def _first_open_start(t: Column, wm: Column, size: int, slide: int, lateness: int) -> Column:
    """Smallest window start whose window a row at ``t`` still counts in, given watermark ``wm``."""
    first = (t - size) - F.pmod(t - size, F.lit(slide)) + slide  # smallest multiple of slide > t - size
    # window [s, s + size) counts while wm < s + size + lateness, i.e. s > wm - size - lateness
    open_from = (wm - size - lateness) - F.pmod(wm - size - lateness, F.lit(slide)) + slide
    return F.when(wm.isNull(), first).otherwise(F.greatest(first, open_from))


def counted_requests(log: DataFrame, size: int = SIZE, slide: int = SLIDE, delay: int = DELAY,
                     lateness: int = LATENESS) -> DataFrame:
    """GET requests for pages with the first and last window start each one counts in."""
    req = requests_with_watermark(log, delay).where(F.col("method") == "GET")
    last = F.col("t") - F.pmod(F.col("t"), F.lit(slide))
    return req.withColumn("s_lo", _first_open_start(F.col("t"), F.col("wm"), size, slide, lateness)).withColumn("s_hi", last)


def page_counts_of(log: DataFrame, size: int = SIZE, slide: int = SLIDE) -> DataFrame:
    """Counted requests per (window, url), as last revised by late lines."""
    req = counted_requests(log, size, slide)
    # each request covers the window starts s_lo..s_hi; a sweep turns the ranges into counts
    counts = range_counts(req, ["url"], F.col("s_lo"), F.col("s_hi"), slide, out="views").withColumnRenamed("_start", "_s")
    return counts.select(
        F.timestamp_seconds("_s").alias("window_start"), F.timestamp_seconds(F.col("_s") + size).alias("window_end"),
        "url", "views",
    )


def hot_pages_of(log: DataFrame, n: int = TOP) -> DataFrame:
    counts = page_counts_of(log)
    ranked = top_n(counts, ["window_start"], [F.col("views").desc(), F.col("url").asc()], n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "url", "views")


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three pages per 10 min window sliding by 5 s, with late lines accepted for one minute."""
    return hot_pages_of(read_table(spark, data_dir, "access_log"))


def hot_pages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text report per window of the hot-pages ranking."""
    line = F.format_string("No%d: url=%s views=%d", F.col("rank"), F.col("url"), F.col("views"))
    return ranking_report(hot_pages(spark, data_dir), "window_end", "rank", line)


def late_rows_of(log: DataFrame, size: int = SIZE, slide: int = SLIDE) -> DataFrame:
    """Requests too late for every window that contains them (the side output)."""
    req = counted_requests(log, size, slide)
    return req.where(F.col("s_lo") > F.col("s_hi")).select("line_no", "ip", "ts", "url")


def hot_pages_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_rows_of(read_table(spark, data_dir, "access_log"))


def page_count_revisions(spark: SparkSession, data_dir: str, size: int = SIZE, slide: int = SLIDE,
                         lateness: int = LATENESS) -> DataFrame:
    """Every firing of a per-url window count: the on-time firing, then one re-firing per late request.

    A request is on time for a window when the watermark it meets is still
    before the window end, and late while the window is inside its lateness.
    ``revision`` 0 is the on-time firing (when there were on-time requests);
    each late request gives the next revision with the count so far.
    ``line_no`` is the request that caused the firing (null for the on-time one).
    """
    req = counted_requests(read_table(spark, data_dir, "access_log"), size, slide, lateness=lateness)
    req = req.where(F.col("s_lo") <= F.col("s_hi"))
    wm = F.coalesce(F.col("wm"), F.lit(-(2**62)))
    # windows with end > wm are on time: start > wm - size
    on_from = (wm - size) - F.pmod(wm - size, F.lit(slide)) + slide
    req = req.withColumn("_on_lo", F.greatest(F.col("s_lo"), on_from))
    on_time = req.where(F.col("_on_lo") <= F.col("s_hi")).select(
        "url", F.explode(F.sequence("_on_lo", "s_hi", F.lit(slide).cast("long"))).alias("_s")
    ).groupBy("url", "_s").agg(F.count(F.lit(1)).alias("_base"))
    late = req.where(F.col("s_lo") < F.col("_on_lo")).select(
        "url", "line_no",
        F.explode(F.sequence("s_lo", F.least(F.col("_on_lo") - slide, F.col("s_hi")), F.lit(slide).cast("long"))).alias("_s"),
    )
    from pyspark.sql import Window

    late_n = late.withColumn("revision", F.row_number().over(Window.partitionBy("url", "_s").orderBy("line_no")))
    base_rows = on_time.select("url", "_s", F.lit(0).cast("long").alias("revision"), F.lit(None).cast("long").alias("line_no"),
                               F.col("_base").alias("views"))
    late_rows = late_n.join(on_time, ["url", "_s"], "left").select(
        "url", "_s", F.col("revision").cast("long"), "line_no",
        (F.coalesce(F.col("_base"), F.lit(0)) + F.col("revision")).alias("views"),
    )
    out = base_rows.unionByName(late_rows)
    return out.select(
        F.timestamp_seconds("_s").alias("window_start"), F.timestamp_seconds(F.col("_s") + size).alias("window_end"),
        "url", "revision", "line_no", "views",
    )


def lateness_audit(spark: SparkSession, data_dir: str, delay: int = 10, chunk: int = LINE_CHUNK) -> DataFrame:
    """Per well-formed line: its time, the largest time so far, the watermark and whether it is late."""
    parsed = parse_access_log(read_table(spark, data_dir, "access_log")).where(F.col("status") == "ok")
    t = parsed.withColumn("t", F.unix_seconds("ts"))
    with_max = running(t, [], "line_no", "line_no", [Running("_prev_max", "max", F.col("t"))], chunk=chunk, exclusive=True)
    max_seen = F.greatest(F.col("t"), F.col("_prev_max"))
    wm = F.col("_prev_max") - delay
    return with_max.select(
        "line_no", "ts",
        F.timestamp_seconds(max_seen).alias("max_seen"),
        F.timestamp_seconds(wm).alias("watermark"),
        F.coalesce(F.col("t") < wm, F.lit(False)).alias("is_late"),
        (max_seen - F.col("t")).alias("lag_seconds"),
    )


def page_views_by_url_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct client ips per URL and UTC hour, over GET requests for pages."""
    parsed = parse_access_log(read_table(spark, data_dir, "access_log")).where(
        (F.col("status") == "ok") & (F.col("method") == "GET")
    )
    pages = exclude_static_assets(parsed)
    return pages.groupBy(hour_start(F.unix_seconds("ts")).alias("hour_start"), "url").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("ip").alias("distinct_ips")
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return.
_PARSED_LOG = """
WITH f AS (SELECT line_no, string_split(line, ' ') AS p FROM access_log),
g AS (SELECT line_no, p, CASE WHEN len(p) >= 7 THEN try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') END AS t FROM f),
ok AS (SELECT line_no, p[1] AS ip, p[2] AS user_id, t AS ts, p[6] AS method, p[7] AS url, epoch(t)::BIGINT AS s
       FROM g WHERE t IS NOT NULL)
"""

INGEST_ACCESS_LOG_SQL = """
WITH f AS (SELECT line_no, string_split(line, ' ') AS p FROM access_log),
g AS (SELECT line_no, p, CASE WHEN len(p) >= 7 THEN try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') END AS t FROM f)
SELECT line_no,
       CASE WHEN t IS NOT NULL THEN p[1] END AS ip, CASE WHEN t IS NOT NULL THEN p[2] END AS user_id,
       t AS ts, CASE WHEN t IS NOT NULL THEN p[6] END AS method, CASE WHEN t IS NOT NULL THEN p[7] END AS url,
       CASE WHEN t IS NOT NULL THEN 'ok' ELSE 'rejected' END AS status
FROM g
"""

_NON_ASSET = """
, na AS (SELECT *, max(s) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
         FROM ok WHERE NOT regexp_matches(url, '\\.(css|js|ico|png|gif|svg|html|ttf|jpg)$'))
, req AS (SELECT * FROM na WHERE method = 'GET')
"""

HOT_PAGES_SQL = _PARSED_LOG + _NON_ASSET + """
, w AS (SELECT url, s - s % 5 - i * 5 AS ws, m FROM req, range(120) r(i))
, c AS (SELECT ws, url, count(*) AS views FROM w WHERE m IS NULL OR m - 1 < ws + 600 + 60 GROUP BY ws, url)
, r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, url) AS rk FROM c)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 600) * 1000000) AS window_end,
       CAST(rk AS INTEGER) AS rank, url, views
FROM r WHERE rk <= 3
"""

HOT_PAGES_LATE_ROWS_SQL = _PARSED_LOG + _NON_ASSET + """
SELECT line_no, ip, ts, url FROM req WHERE m - 1 >= s - s % 5 + 600 + 60
"""

HOT_PAGES_REPORT_SQL = _PARSED_LOG + _NON_ASSET + """
, w AS (SELECT url, s - s % 5 - i * 5 AS ws, m FROM req, range(120) r(i))
, c AS (SELECT ws, url, count(*) AS views FROM w WHERE m IS NULL OR m - 1 < ws + 600 + 60 GROUP BY ws, url)
, r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, url) AS rk FROM c)
SELECT make_timestamp((ws + 600) * 1000000) AS window_end,
       'window end: ' || strftime(make_timestamp((ws + 600) * 1000000), '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('No' || rk || ': url=' || url || ' views=' || views, chr(10) ORDER BY rk) AS report
FROM r WHERE rk <= 3 GROUP BY ws
"""

LATENESS_AUDIT_SQL = _PARSED_LOG + """
, a AS (SELECT line_no, ts, s, max(s) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM ok)
SELECT line_no, ts, make_timestamp(greatest(s, coalesce(pm, s)) * 1000000) AS max_seen,
       make_timestamp((pm - 10) * 1000000) AS watermark,
       coalesce(s < pm - 10, false) AS is_late, greatest(s, coalesce(pm, s)) - s AS lag_seconds
FROM a
"""

PAGE_VIEWS_BY_URL_HOURLY_SQL = _PARSED_LOG + """
SELECT date_trunc('hour', ts) AS hour_start, url, count(*) AS views, count(DISTINCT ip) AS distinct_ips
FROM ok WHERE method = 'GET' AND NOT regexp_matches(url, '\\.(css|js|ico|png|gif|svg|html|ttf|jpg)$')
GROUP BY 1, 2
"""
