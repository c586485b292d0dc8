"""The corpus pipeline and operators on rows without doc_id or with a repeated one."""

import numpy as np

import corpus_pipeline
from tidemark.llm import contamination, minhash
from tidemark.llm.words import WordHashes, plain_words, run_keys

ITEM = "seven green boats left the old harbour before the first bell rang over the quiet bay"


def words(*numbers):
    return " ".join(f"w{k}" for k in numbers)


def test_rows_that_share_a_doc_id_link_by_their_own_text(spark):
    near = words(*range(199), 500)
    rows = [(1, words(*range(900, 950))), (1, words(*range(200))), (5, words(*range(200))), (3, near), (None, near)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in got.collect()), key=str) == sorted(
        [(1, 1, True), (1, 1, True), (5, 1, False), (3, 1, False), (None, None, True)], key=str)


def test_pairs_that_items_share_are_not_seeds():
    texts = [f"{ITEM} {words(*range(10 * k, 10 * k + 25))}" for k in range(20)]
    hashes = WordHashes()
    items = [(k, hashes.of(plain_words(t))) for k, t in enumerate(texts)]
    index = contamination.ItemIndex(items, 0.6)
    shared = run_keys(hashes.of(plain_words(ITEM)), 2)
    assert 0 < np.isin(shared, index.keys).sum() < len(np.unique(shared))
    assert (index.need >= 1).all()
    assert all(k in {hit[0] for hit in index.find(item)} for k, item in items)


def test_short_items_are_found_on_request(spark):
    docs = spark.createDataFrame([(1, "they saw purple elephants there")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Purple elephants")], "item_id long, text string")
    assert contamination.find_contamination(docs, items).count() == 0
    assert [r.item_id for r in contamination.find_contamination(docs, items, min_words=2).collect()] == [7]


def test_pipeline_runs_on_a_small_table(spark, tmp_path):
    """Made-up texts: leaked and copied rows go, with and without doc_id, and the rest is encoded."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    clean = [(k, words(*range(40 * k, 40 * k + 40)), "en", "a", 1) for k in range(60)]
    odd = [(100, clean[3][1], "en", "a", 1), (101, f"so {ITEM} again", "en", "a", 1), (None, f"and {ITEM} too", None, None, None),
           (None, None, None, None, None), (102, "", "en", "a", 0)]
    spark.createDataFrame(clean + odd, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(k, 1, int(k % 10 == 0)) for k in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    leaks = corpus_pipeline.drop_contaminated(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert leaks.columns == [c.split()[0] for c in schema.split(", ")]
    assert leaks.count() == len(clean + odd) - 2
    single = corpus_pipeline.drop_near_duplicates(spark, leaks, str(tmp_path))
    assert {r.doc_id for r in single.collect()} == {*range(60), 102, None}
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} <= {*range(60), 102, None} and len(out) > 30
    assert all(len(r.ids) == 4 * r.n_tokens for r in out)
