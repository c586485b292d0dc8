import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tidemark.plans import sensors as S

CASES = [
    (S.sensor_rolling_min, S.ROLLING_MIN_SQL),
    (S.sensor_rolling_min_by, S.ROLLING_MIN_BY_SQL),
    (S.sensor_rolling_max_by, S.ROLLING_MAX_BY_SQL),
    (S.sensor_rolling_reduce, S.ROLLING_REDUCE_SQL),
    (S.sensor_count_window, S.COUNT_WINDOW_SQL),
    (S.sensor_over_rows_stats, S.OVER_ROWS_STATS_SQL),
    (S.sensor_tumble_stats, S.TUMBLE_STATS_SQL),
    (S.sensor_window_min, S.WINDOW_MIN_SQL),
    (S.sensor_window_span, S.WINDOW_SPAN_SQL),
    (S.sensor_reading_counts, S.READING_COUNTS_SQL),
    (S.sensor_avg_temp, S.AVG_TEMP_SQL),
    (S.sensor_top2, S.TOP2_SQL),
    (S.sensor_sorted, S.SORTED_SQL),
    (S.sensor_value_jump, S.VALUE_JUMP_SQL),
    (S.sensor_split_high_low, S.SPLIT_HIGH_LOW_SQL),
    (S.sensor_side_output, S.SIDE_OUTPUT_SQL),
    (S.sensor_filter_project, S.FILTER_PROJECT_SQL),
    (S.sensor_id_split, S.ID_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sensor_job_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("job,sql", CASES[:9], ids=[c[0].__name__ for c in CASES[:9]])
def test_sensor_job_on_odd_rows(spark, job, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), sql, odd)


def test_chunking_does_not_change_running_results(spark, sf001):
    from tidemark.operators.rolling import Running, running

    df = S.readings(spark, sf001)
    a = running(df, ["id"], "ts", "seq", [Running("m", "min", F.col("temperature"))], chunk=7)
    b = running(df, ["id"], "ts", "seq", [Running("m", "min", F.col("temperature"))], chunk=10**9)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def java_hash(s: str, factor: int = 20) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    h = h - (1 << 32) if h >= 1 << 31 else h
    v = (h * factor + 1) & 0xFFFFFFFF
    return v - (1 << 32) if v >= 1 << 31 else v


def test_hash_code_matches_java_string_hash(spark, sf001):
    got = {r.id: r.hash_code for r in S.sensor_hash_code(spark, sf001).collect()}
    assert got
    for k, v in got.items():
        assert v == java_hash(k)
    # made-up ids for the test: empty, non-ASCII and a character outside the BMP
    ids = ["sensor_1", "", "Zoë_7", "\U0001F600x", "a" * 40]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    from tidemark.functions.text import hash_code, register_hash_code

    out = {r.id: r.h for r in df.select("id", hash_code(F.col("id")).alias("h")).collect()}
    assert out == {i: java_hash(i) for i in ids}
    assert out["sensor_1"] == -527502735
    register_hash_code(spark)
    df.createOrReplaceTempView("ids_v")
    sql_out = {r.id: r.h for r in spark.sql("SELECT id, hash_code(id, 20) AS h FROM ids_v").collect()}
    assert sql_out == out


def rise_model(rows, duration=10):
    """Naive sequential model of the sustained-rise alert over one sensor's rows."""
    out, prev, armed = [], None, None
    for ts, _, t in rows:
        if armed is not None and ts >= armed + duration:
            out.append((armed, armed + duration))
            armed = None
        if prev is not None:
            if t > prev and armed is None:
                armed = ts
            elif t < prev:
                armed = None
        prev = t
    if armed is not None:
        out.append((armed, armed + duration))
    return out


def test_sustained_rise_matches_sequential_model(spark, sf001):
    con = duck(sf001)
    rows = con.execute(
        "SELECT id, ts, seq, temperature FROM sensor_readings WHERE temperature IS NOT NULL ORDER BY id, ts, seq"
    ).fetchall()
    by_id = {}
    for i, ts, seq, t in rows:
        by_id.setdefault(i, []).append((ts, seq, t))
    want = sorted((i, a, b) for i, rs in by_id.items() for a, b in rise_model(rs))
    got = sorted(tuple(r) for r in S.sensor_sustained_rise(spark, sf001).collect())
    assert got == want and len(want) > 0


def test_sustained_rise_boundaries(spark):
    # a deadline reached exactly by the next reading fires before it is taken;
    # an equal value keeps the timer; a fall cancels it
    rows = [("s", 0, 10.0, 1), ("s", 1, 11.0, 2), ("s", 5, 11.0, 3), ("s", 11, 12.0, 4),
            ("s", 12, 11.0, 5), ("s", 13, 12.0, 6), ("s", 20, 12.0, 7)]
    df = spark.createDataFrame(rows, "id string, ts long, temperature double, seq long")
    got = sorted(tuple(r) for r in S.sustained_rise_of(df).collect())
    assert got == [("s", 1, 11), ("s", 13, 23)]


def test_value_jump_of_exactly_threshold_does_not_alert(spark):
    rows = [("a", 1, 10.0, 1), ("a", 2, 20.0, 2), ("a", 3, None, 3), ("a", 4, 30.5, 4)]
    df = spark.createDataFrame(rows, "id string, ts long, temperature double, seq long")
    assert [r.seq for r in S.value_jump_of(df).collect()] == [4]


def test_split_words_table_function_in_lateral_join(spark, sf001):
    from tidemark.functions.text import register_split_words

    register_split_words(spark)
    S.readings(spark, sf001).createOrReplaceTempView("readings_v")
    a = spark.sql("SELECT r.seq, w.position, w.word, w.length FROM readings_v r, LATERAL split_words(r.id, '_') w")
    b = S.sensor_id_split(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_window_profile_of_each_group(spark):
    rows = [("a", 0, 1.0, 1), ("a", 59, 4.0, 2), ("a", 30, 2.0, 3), ("a", 60, None, 4), ("b", 61, 7.0, 5)]
    df = spark.createDataFrame(rows, "id string, ts long, temperature double, seq long")
    schema = "id string, start long, readings long, median double, spread double"
    out = S.group_apply(df, ["id"], lambda pdf: S._window_profile(pdf).set_axis(["id", "start", "readings", "median", "spread"], axis=1)
                        .assign(start=lambda d: d["start"].map(lambda t: int(t.timestamp()))), schema, window_seconds=60)
    assert {tuple(r) for r in out.collect()} == {("a", 0, 3, 2.0, 3.0), ("a", 60, 1, None, None), ("b", 60, 1, 7.0, 0.0)}


def test_rows_frame_carries_from_short_chunks(spark):
    from tidemark.operators.rolling import rows_frame

    # one row per chunk: each frame must reach two chunks back
    rows = [("a", t, i, float(p)) for i, (t, p) in enumerate([(0, 9), (100, 1), (200, 2), (300, 3)])]
    df = spark.createDataFrame(rows, "k string, t long, seq long, p double")
    out = rows_frame(df, ["k"], "t", "seq", 2, [("m", F.max("p")), ("n", F.count(F.lit(1)))], chunk=100)
    assert [(r.m, r.n) for r in out.orderBy("t").collect()] == [(9.0, 1), (9.0, 2), (9.0, 3), (3.0, 3)]


@pytest.mark.parametrize("chunk", [5, "balanced"])
def test_balanced_and_time_chunks_agree(spark, sf001, chunk):
    from tidemark.operators.rolling import Running, next_row_within, previous_row, rows_frame, running

    df = S.readings(spark, sf001)
    ref_run = running(df, ["id"], "ts", "seq", [Running("m", "min", F.col("temperature"))], chunk=10**9)
    alt_run = running(df, ["id"], "ts", "seq", [Running("m", "min", F.col("temperature"))], chunk=chunk)
    assert ref_run.exceptAll(alt_run).count() == 0
    ref_prev = previous_row(df, ["id"], "ts", "seq", ["seq"], chunk=10**9)
    assert ref_prev.exceptAll(previous_row(df, ["id"], "ts", "seq", ["seq"], chunk=chunk)).count() == 0
    ref_next = next_row_within(df, ["id"], "ts", "seq", ["seq"], 3, chunk=10**9)
    assert ref_next.exceptAll(next_row_within(df, ["id"], "ts", "seq", ["seq"], 3, chunk=chunk)).count() == 0
    aggs = [("m", F.max("temperature")), ("n", F.count(F.lit(1)))]
    ref_rows = rows_frame(df, ["id"], "ts", "seq", 2, aggs, chunk=10**9)
    assert ref_rows.exceptAll(rows_frame(df, ["id"], "ts", "seq", 2, aggs, chunk=chunk)).count() == 0


@pytest.mark.parametrize("chunk", [7, "balanced"])
def test_range_frame_chunks_agree(spark, sf001, chunk):
    from tidemark.operators.rolling import range_frame

    df = S.readings(spark, sf001)
    aggs = [("m", F.max("temperature")), ("n", F.count(F.lit(1)))]
    ref = range_frame(df, ["id"], "ts", 20, aggs, chunk=10**9)
    alt = range_frame(df, ["id"], "ts", 20, aggs, chunk=chunk, tiebreak="seq")
    assert ref.exceptAll(alt).count() == 0 and alt.exceptAll(ref).count() == 0


def test_group_apply_joins_groups_that_span_batches():
    """Groups cut by batches reach the function whole, and many groups share one result frame."""
    rows = pd.DataFrame({"id": ["a"] * 5 + ["b"] * 2 + [None] * 3 + ["c"], "v": range(11)})
    count = lambda pdf: pd.DataFrame({"id": [pdf["id"].iat[0]], "n": [len(pdf)], "v": [int(pdf["v"].sum())]})
    for size in (1, 2, 3, 11):
        frames = list(S._apply_to_groups((rows.iloc[i:i + size] for i in range(0, 11, size)), ["id"], count))
        out = pd.concat(frames)
        assert out["n"].tolist() == [5, 2, 3, 1] and out["v"].tolist() == [10, 11, 24, 10]
    assert len(frames) == 2
