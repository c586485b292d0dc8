"""The day's figures of the whole business, drawn from the jobs of each area."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.functions.time import utc_date
from tidemark.plans.commerce import page_views
from tidemark.plans.marketing import ad_clicks_capped
from tidemark.plans.payments import order_settlement_status
from tidemark.plans.security import login_fail_consecutive
from tidemark.sources.tables import read_table

FIGURES = ["page_views", "visitors", "installs", "ad_clicks", "orders", "orders_paid", "orders_settled", "login_attacks"]


def daily_overview_of(parts: list[DataFrame]) -> DataFrame:
    """Merge tables of ``day`` and some of the figures into one row per day; a missing figure is 0."""
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    days = every.where(F.col("day").isNotNull()).groupBy("day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in FIGURES])
    return days.where(F.greatest(*FIGURES) > 0)


def shop_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic, installs, valid ad clicks, orders, settlements and login attacks per UTC day."""

    def per_day(df: DataFrame, seconds: Column, **figures: Column) -> DataFrame:
        return df.groupBy(utc_date(seconds).alias("day")).agg(*[f.alias(name) for name, f in figures.items()])

    rows = F.count(F.lit(1))
    # views per user and day first, so that distinct users need no second pass over the views
    users = page_views(read_table(spark, data_dir, "user_behavior")).groupBy(utc_date("ts").alias("day"), "user_id").agg(rows.alias("n"))
    installs = read_table(spark, data_dir, "app_events").where(F.col("behavior") == "install")
    return daily_overview_of([
        users.groupBy("day").agg(F.sum("n").alias("page_views"), F.count("user_id").alias("visitors")),
        per_day(installs, F.floor(F.col("ts") / 1000), installs=rows),
        per_day(ad_clicks_capped(spark, data_dir), F.col("ts"), ad_clicks=rows),
        per_day(order_settlement_status(spark, data_dir), F.unix_seconds("create_ts"), orders=rows,
                orders_paid=F.count_if("paid_in_time"), orders_settled=F.count_if("settled")),
        per_day(login_fail_consecutive(spark, data_dir), F.unix_seconds("first_ts"), login_attacks=rows),
    ]).select("day", *FIGURES)
