"""Shop price jobs: highest price per item type over row and time frames (OVER windows).

``event_time`` is ``yyyy-MM-dd HH:mm:ss`` read as UTC; rows whose time does not
parse are left out.  Rows are ordered per item type by ``(event_time, seq)``.
There are only a dozen item types and their quote rate grows with the data,
so frames are computed in balanced chunks: rows range-partitioned on (type,
time, seq), which splits a busy type over many tasks (see
:mod:`tidemark.operators.rolling`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.operators.rolling import BALANCED, Running, rows_frame, running
from tidemark.sources.tables import read_table


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "shop_prices")
    ts = F.try_to_timestamp(F.col("event_time"), F.lit("yyyy-MM-dd HH:mm:ss"))
    return df.withColumn("ts", ts).where(F.col("ts").isNotNull()).withColumn("t", F.unix_seconds("ts"))


def shop_price_rows_max(spark: SparkSession, data_dir: str, preceding: int = 2) -> DataFrame:
    """Highest price over each quote and the two quotes before it of the same item type."""
    out = rows_frame(quotes(spark, data_dir), ["item_type"], "t", "seq", preceding, [("max_price", F.max("price"))],
                     chunk=BALANCED)
    return out.select("seq", "item_type", "item_id", "ts", "price", "max_price")


def shop_price_range_max(spark: SparkSession, data_dir: str, preceding_seconds: int = 120) -> DataFrame:
    """Highest price of an item type over [ts - 2 min, ts]; equal times share one frame."""
    rows = quotes(spark, data_dir)
    # quotes of one type and time share a frame, so the frames run over one row per type and minute
    frame = Window.partitionBy("item_type").orderBy("t").rangeBetween(-preceding_seconds, 0)
    peaks = rows.groupBy("item_type", "t").agg(F.max("price").alias("_peak"))
    out = rows.join(peaks.select("item_type", "t", F.max("_peak").over(frame).alias("max_price")), ["item_type", "t"])
    return out.select("seq", "item_type", "item_id", "ts", "price", "max_price")


def shop_price_running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running highest price per item type, by rows (``max_rows``) and by time range (``max_range``)."""
    run = running(quotes(spark, data_dir), ["item_type"], "t", "seq", [Running("max_rows", "max", F.col("price"))],
                  chunk=BALANCED)
    # rows of one time are adjacent in the order: the largest running value among them is the range value
    max_range = F.max("max_rows").over(Window.partitionBy("item_type", "t"))
    return run.select("seq", "item_type", "ts", "price", "max_rows", max_range.alias("max_range"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.
_QUOTES = """
WITH q AS (SELECT *, try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS ts FROM shop_prices),
k AS (SELECT *, epoch(ts)::BIGINT AS t FROM q WHERE ts IS NOT NULL)
"""

SHOP_PRICE_ROWS_MAX_SQL = _QUOTES + """
SELECT seq, item_type, item_id, ts, price,
       max(price) OVER (PARTITION BY item_type ORDER BY t, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS max_price
FROM k
"""

SHOP_PRICE_RANGE_MAX_SQL = _QUOTES + """
SELECT seq, item_type, item_id, ts, price,
       max(price) OVER (PARTITION BY item_type ORDER BY t RANGE BETWEEN 120 PRECEDING AND CURRENT ROW) AS max_price
FROM k
"""

SHOP_PRICE_RUNNING_MAX_SQL = _QUOTES + """
SELECT seq, item_type, ts, price,
       max(price) OVER (PARTITION BY item_type ORDER BY t, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_rows,
       max(price) OVER (PARTITION BY item_type ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_range
FROM k
"""
