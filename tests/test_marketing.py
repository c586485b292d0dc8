import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidemark.plans import marketing as M

CASES = [
    (M.app_channel_stats, M.APP_CHANNEL_STATS_SQL),
    (M.app_behavior_daily, M.APP_BEHAVIOR_DAILY_SQL),
    (M.ad_clicks_capped, M.AD_CLICKS_CAPPED_SQL),
    (M.ad_click_blacklist, M.AD_CLICK_BLACKLIST_SQL),
    (M.ad_clicks_by_province, M.AD_CLICKS_BY_PROVINCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_marketing_job_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


def test_quota_resets_at_local_midnight(spark):
    # 12 clicks straddling 16:00 UTC (local midnight at UTC+8): 6 before, 6 after
    base = 1715011200 - 6  # 2024-05-06 16:00:00 UTC minus 6 s
    rows = [("u", "a", "p", "c", base + i, i) for i in range(12)]
    df = spark.createDataFrame(rows, "user_id string, ad_id string, province string, city string, ts long, seq long")
    tagged = M.capped_clicks_of(df)
    assert tagged.where(F.col("status") == "pass").count() == 12
    assert M.blacklist_of(tagged).count() == 0


def test_eleventh_click_warns_once(spark):
    rows = [("u", "a", "p", None, 1715000000, i) for i in range(15)]
    df = spark.createDataFrame(rows, "user_id string, ad_id string, province string, city string, ts long, seq long")
    tagged = M.capped_clicks_of(df)
    warns = M.blacklist_of(tagged).collect()
    assert len(warns) == 1 and warns[0].message == "Click ad over 10 times today."
    assert tagged.where(F.col("status") == "pass").agg(F.max("seq")).first()[0] == 9
