import pytest
from pyspark.sql import functions as F

from tidemark.operators.rows import filter_rows, project, to_changelog, to_string_map, tokenize
from tidemark.sources.text import divert_rejected, event_table, parse_csv_messages, parse_delimited, read_csv_table


def test_project_filter_tokenize(spark):
    df = spark.createDataFrame([(1, "a  b "), (2, None)], "id long, s string")
    assert project(df, "id * 10 AS x").collect()[0].x == 10
    assert filter_rows(df, "id = 2").count() == 1 and filter_rows(df, F.col("id") == 1).count() == 1
    assert [r.token for r in tokenize(df.where("id = 1"), "s").collect()] == ["a", "", "b"]
    assert [r.token for r in tokenize(df.where("id = 1"), "s", drop_empty=True).collect()] == ["a", "b"]


def test_csv_round_trip(spark, tmp_path):
    # made-up readings for the test
    rows = [("s_1", 5, 25.8), ("s,2", 6, None)]
    df = spark.createDataFrame(rows, "id string, ts long, temperature double")
    df.write.mode("overwrite").option("escape", '"').csv(str(tmp_path / "t"))
    back = read_csv_table(spark, str(tmp_path / "t"), "id string, ts long, temperature double")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_messages_and_lines(spark):
    msgs = spark.createDataFrame([(1, '"a,""b",5,1.5'), (2, "x,notanumber"), (3, "y,7,")], "off long, value string")
    got = {r.off: (r.id, r.ts, r.temperature, r.status) for r in
           parse_csv_messages(msgs, "id string, ts long, temperature double", keep=["off"]).collect()}
    assert got[1] == ('a,"b', 5, 1.5, "ok") and got[2][3] == "rejected" and got[3] == ("y", 7, None, "ok")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("event_type", T.StringType()),
                           T.StructField("tx_id", T.StringType()), T.StructField("ts", T.LongType())])
    lines = spark.createDataFrame([(1, "7,create,,100"), (2, "7,pay,t1"), (3, "x,pay,t1,5")], "seq long, value string")
    parsed = {r.seq: (r.tx_id, r.status) for r in parse_delimited(lines, schema, keep=["seq"]).collect()}
    assert parsed == {1: ("", "ok"), 2: (None, "rejected"), 3: (None, "rejected")}


def test_rejected_messages_are_kept_unchanged(spark, tmp_path):
    # made-up messages for the test: a number that is none, a missing field, no message
    msgs = spark.createDataFrame([(1, "s,5,1.5"), (2, "s,5,abc"), (3, "s,5"), (4, None), (5, ",,")], "off long, value string")
    parsed = parse_csv_messages(msgs, "id string, ts long, temperature double", keep=["off"])
    accepted = divert_rejected(parsed, str(tmp_path / "rejected"))
    assert sorted(map(tuple, accepted.collect())) == [(1, "s", 5, 1.5), (5, None, None, None)]
    rejected = spark.read.parquet(str(tmp_path / "rejected")).collect()
    assert {r.off: r.rejected_text for r in rejected} == {2: "s,5,abc", 3: "s,5", 4: None}
    with pytest.raises(Exception, match="rejected record: "):
        divert_rejected(parsed, None).collect()


def test_changelog_and_maps(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 11), ("b", 1, 5)], "k string, v long, cnt long")
    rows = sorted((r.k, r.v, r.is_add, r.cnt) for r in to_changelog(df, ["k"], ["v"], ["cnt"]).collect())
    assert rows == [("a", 1, True, 10), ("a", 2, False, 10), ("a", 2, True, 11), ("b", 1, True, 5)]
    m = df.select(to_string_map(["k", "cnt"]).alias("m")).first().m
    assert m == {"k": "a", "cnt": "10"}


def test_event_table_view(spark):
    df = spark.createDataFrame([("s", 5)], "id string, ts long")
    event_table(df, "ev_v", {"sensor": "id", "event_time": "timestamp_seconds(ts)"}, time_col="event_time")
    assert spark.sql("SELECT sensor FROM ev_v").first().sensor == "s"
