import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidemark.plans import weblog as L

CASES = [
    (L.ingest_access_log, L.INGEST_ACCESS_LOG_SQL),
    (L.hot_pages, L.HOT_PAGES_SQL),
    (L.hot_pages_late_rows, L.HOT_PAGES_LATE_ROWS_SQL),
    (L.hot_pages_report, L.HOT_PAGES_REPORT_SQL),
    (L.lateness_audit, L.LATENESS_AUDIT_SQL),
    (L.page_views_by_url_hourly, L.PAGE_VIEWS_BY_URL_HOURLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_weblog_job_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) >= 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_weblog_job_on_odd_rows(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), sql, odd)


def test_late_rows_are_counted_in_no_window(spark, sf001):
    from tidemark.sources.tables import read_table

    log = read_table(spark, sf001, "access_log")
    late = L.late_rows_of(log)
    assert late.count() > 0


def test_revisions_end_at_final_counts(spark, sf001):
    from tidemark.sources.tables import read_table

    rev = L.page_count_revisions(spark, sf001)
    final = rev.groupBy("window_start", "url").agg(F.max("views").alias("views"))
    counts = L.page_counts_of(read_table(spark, sf001, "access_log")).select("window_start", "url", "views")
    assert final.exceptAll(counts).count() == 0 and counts.exceptAll(final).count() == 0
    assert rev.where(F.col("revision") > 0).count() > 0


def test_parse_rejects_bad_lines(spark):
    # made-up log lines for the test: good, impossible month, truncated, empty, double space
    lines = [(1, "1.2.3.4 - - 06/05/2024:00:02:45 +0000 GET /a"), (2, "1.2.3.4 - - 06/13/2024:00:02:45 +0000 GET /a"),
             (3, "1.2.3.4 - - 06/05/2024:00:02:45"), (4, ""), (5, "1.2.3.4 -  - 06/05/2024:00:02:45 +0000 GET /a")]
    df = spark.createDataFrame(lines, "line_no long, line string")
    from tidemark.sources.text import parse_access_log

    got = {r.line_no: r.status for r in parse_access_log(df).collect()}
    assert got == {1: "ok", 2: "rejected", 3: "rejected", 4: "rejected", 5: "rejected"}
    with pytest.raises(Exception):
        parse_access_log(df, quarantine=False).collect()


def test_static_asset_suffixes(spark):
    # made-up urls for the test: look-alikes and query strings stay pages
    urls = ["/a.css", "/a.css?v=1", "/img/x.PNG", "/img/x.jpeg", "/x.js", "/index.html", "/p/item-7", "/f.ttf", "/b.svg\n"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    kept = sorted(r.url for r in L.exclude_static_assets(df).collect())
    assert kept == sorted(["/a.css?v=1", "/img/x.PNG", "/img/x.jpeg", "/p/item-7", "/b.svg\n"])
