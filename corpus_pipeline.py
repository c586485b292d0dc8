"""Training-corpus pipeline: filter toxic texts, near copies and benchmark leaks, then encode what is left.

Each stage takes the documents that the stage before it kept, as a table read
back from Parquet.  Call ``run`` for the whole pipeline.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm import bpe, contamination, jobs, minhash, toxicity
from tidemark.session import run_dir
from tidemark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    columns = docs.columns
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    kept = docs.select(F.struct(*columns).alias("document"), "text")
    return model.score(kept).where(F.col("score") < jobs.TOXIC_SCORE).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest doc_id.

    Of repeated rows of a doc_id the one whose text sorts first stays.  Rows
    without doc_id stay once per distinct text.
    """
    removed = minhash.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    left = docs.join(removed, "doc_id", "left_anti").select(*docs.columns)
    # only repeated rows are shuffled with their texts
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    single = left.where("doc_id is not null").join(repeated, "doc_id", "left_anti").select(*docs.columns)
    again = left.join(repeated, "doc_id", "left_semi").select(*docs.columns).unionByName(left.where("doc_id is null"))
    row = F.min_by(F.struct(*docs.columns), F.struct("text")).alias("row")
    once = again.groupBy(F.col("doc_id").alias("id"), F.when(F.col("doc_id").isNull(), F.col("text")).alias("own")).agg(row)
    return single.unionByName(once.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.

    They are judged by their text, so rows without doc_id or with a repeated one are too.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = contamination.find_contamination(texts, read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["leak"], "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as an array."""
    encoded = bpe.encode_texts(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", F.floor(F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates),
          ("decontamination", drop_contaminated), ("encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder; each stage's table is written before the next reads it."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
