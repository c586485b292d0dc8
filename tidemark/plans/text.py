"""Word counts over document texts: a batch count and a running count in reading order.

Texts are cut into lines at '\\n' and lines into words at every single space.
Empty words at the end of a line are removed; other empty words (from leading
or repeated spaces) are the word ''.  Words are exact text: case, punctuation
and Unicode form matter.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.functions.text import split_keep_inner_empties
from tidemark.session import small_tasks
from tidemark.sources.tables import read_table

CHUNK_BYTES = 8 << 20      # text counted together


def words_of(text: Column) -> Column:
    """All words of a text in order, as one array (lines split at '\\n', words at ' ')."""
    lines = F.split(text, "\n", -1)
    return F.flatten(F.transform(lines, lambda line: split_keep_inner_empties(line, " ")))


def word_count_of(documents: DataFrame) -> DataFrame:
    words = documents.where(F.col("text").isNotNull()).select(F.explode(words_of(F.col("text"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every word over all document texts."""
    return word_count_of(read_table(spark, data_dir, "documents").select("text"))


def _in_chunks(documents: DataFrame, chunk_bytes: int) -> DataFrame:
    """Add ``_chunk``: documents in doc_id order, cut into ranges of about ``chunk_bytes`` of text; null ids come first."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // chunk_bytes + 1
    inner = documents.approxQuantile("doc_id", [k / chunks for k in range(1, chunks)], 0.25 / chunks) if chunks > 1 else []
    bounds = [float("-inf"), *sorted(set(inner or [0.0])), float("inf")]
    ids = documents.withColumn("_id", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    return Bucketizer(splits=bounds, inputCol="_id", outputCol="_chunk").transform(ids).withColumn("_chunk", F.col("_chunk").cast("int")).drop("_id")


def running_word_count_of(documents: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """For each non-empty word occurrence, how often that word was seen so far in (doc_id, position) order.

    Whole texts are shuffled, not their words: each chunk of documents is counted in
    one place.  A word's total over earlier chunks joins its chunk as one more row,
    which comes first and carries that total.
    """
    texts = _in_chunks(documents.where(F.col("text").isNotNull()).select("doc_id", "text"), chunk_bytes)
    full_words = F.filter(words_of(F.col("text")), lambda w: w != "")
    totals = texts.repartition("_chunk").select("_chunk", F.explode(full_words).alias("word")).groupBy("_chunk", "word").agg(
        F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("word").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_chunk", "word", F.sum("n").over(earlier).alias("before")).where(F.col("before").isNotNull())
    rows = texts.unionByName(carried, allowMissingColumns=True).repartition("_chunk")
    words = rows.select("_chunk", "doc_id", "before", F.posexplode(F.when(F.col("before").isNull(), full_words).otherwise(F.array("word")))
                        .alias("_p", "word"))
    words = words.withColumn("position", F.when(F.col("before").isNull(), F.col("_p") + 1).otherwise(0).cast("long"))
    seen = Window.partitionBy("_chunk", "word").orderBy("doc_id", "position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = words.withColumn("running_cnt", F.sum(F.coalesce("before", F.lit(1).cast("long"))).over(seen))
    return counted.where(F.col("position") > 0).select("doc_id", "position", "word", "running_cnt")


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    small_tasks(spark)
    return running_word_count_of(read_table(spark, data_dir, "documents").select("doc_id", "text"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.
_WORDS = r"""
WITH l AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS ln
           FROM documents WHERE text IS NOT NULL),
t AS (SELECT doc_id, ln, CASE WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(line, ' '), ' ') END AS ws FROM l),
w AS (SELECT doc_id, ln, unnest(ws) AS word, generate_subscripts(ws, 1) AS wn FROM t)
"""

WORD_COUNT_SQL = _WORDS + """
SELECT word, count(*) AS cnt FROM w GROUP BY word
"""

RUNNING_WORD_COUNT_SQL = _WORDS + """
, p AS (SELECT doc_id, word, row_number() OVER (PARTITION BY doc_id ORDER BY ln, wn) AS position FROM w WHERE word <> '')
SELECT doc_id, position, word,
       count(*) OVER (PARTITION BY word ORDER BY doc_id, position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_cnt
FROM p
"""
