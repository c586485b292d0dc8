import os

import pytest
from pyspark.sql import functions as F
from tidemark.plans import shop as H
from tidemark.plans import text as X


def test_sessions_merge_exactly_one_gap_apart(spark):
    from tidemark.operators.windows import gap_sessions

    rows = [("a", 0), ("a", 30), ("a", 61), ("a", 61), ("b", 5)]
    df = spark.createDataFrame(rows, "u string, t long")
    got = sorted((r.u, r.n) for r in gap_sessions(df, ["u"], "t", 30, [F.count(F.lit(1)).alias("n")]).collect())
    assert got == [("a", 2), ("a", 2), ("b", 1)]


def test_words_keep_inner_empties(spark):
    # made-up text for the test: leading, doubled and trailing spaces, a CR and mixed case
    df = spark.createDataFrame([(1, " a  b \nWord word\r\n\n")], "doc_id long, text string")
    got = {r.word: r.cnt for r in X.word_count_of(df).collect()}
    assert got == {"": 2, "a": 1, "b": 1, "Word": 1, "word\r": 1}


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_price_ranges_with_many_equal_times(spark, tmp_path, partitions):
    from pyspark.sql import Window, functions as F

    from tidemark.operators.rolling import BALANCED, range_frame

    rows = spark.range(4000).select(
        F.concat(F.lit("i"), "id").alias("item_id"), (F.col("id") % 2).cast("string").alias("item_type"),
        F.date_format(F.timestamp_seconds(F.lit(1_715_000_400) + 60 * F.floor(F.col("id") / 500)), "yyyy-MM-dd HH:mm:ss").alias("event_time"),
        F.pmod(F.xxhash64("id"), F.lit(10_000)).cast("double").alias("price"), F.col("id").alias("seq"))
    rows.write.parquet(str(tmp_path / "shop_prices.parquet"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        quotes = H.quotes(spark, str(tmp_path))
        plain = quotes.withColumn("max_price", F.max("price").over(Window.partitionBy("item_type").orderBy("t").rangeBetween(-120, 0)))
        expected = {(r.seq, r.max_price) for r in plain.collect()}
        assert {(r.seq, r.max_price) for r in H.shop_price_range_max(spark, str(tmp_path)).collect()} == expected
        split = range_frame(quotes, ["item_type"], "t", 120, [("max_price", F.max("price"))], chunk=BALANCED, tiebreak="seq")
        assert {(r.seq, r.max_price) for r in split.collect()} == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_clicks_at_the_time_a_session_opens_belong_to_it(spark):
    from tidemark.operators.rolling import Running, running
    from tidemark.operators.windows import gap_sessions

    df = spark.createDataFrame([("a", 0, 0)] + [("a", 100, i) for i in range(200)] + [("a", 110, 0)], "u string, t long, i long").repartition(4)
    got = sorted(r.n for r in gap_sessions(df, ["u"], "t", 30, [F.count(F.lit(1)).alias("n")]).collect())
    assert got == [1, 201]
    # only one of the rows at 100 opens the session, wherever it stands among them
    opened = running(df, ["u"], "t", "t", [Running("s", "max", F.when((F.col("t") == 0) | (F.col("i") == 77), F.col("t")))], peers=True)
    assert {(r.t, r.s) for r in opened.collect()} == {(0, 0), (100, 100), (110, 100)}


@pytest.mark.parametrize("chunk_bytes", [20, 300, 1 << 20])
def test_running_words_over_sparse_repeated_and_missing_ids(spark, chunk_bytes):
    texts = ["a b  a\n", "b", "", None, " a\nc a", "c c c b", "a"]
    rows = [(k ** 5 * 1_000 if k % 9 else None, texts[k % 7]) for k in range(60)] + [(32_000, "a a")] * 3
    got = X.running_word_count_of(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), chunk_bytes).collect()
    seen, want = {}, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        for word in (text or "").split():
            seen[word] = seen.get(word, 0) + 1
            want.append((word, seen[word]))
    assert sorted((r.word, r.running_cnt) for r in got) == sorted(want)
    ordered = sorted((r for r in got if r.doc_id is not None), key=lambda r: r.running_cnt)
    for word in seen:
        places = [r.doc_id for r in ordered if r.word == word]
        assert places == sorted(places)


def test_running_words_shuffle_texts_not_words(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "b")], "doc_id long, text string")
    plan = X.running_word_count_of(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("posexplode")[0] and "Exchange" in plan
