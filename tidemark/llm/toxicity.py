"""Toxicity scores: gradient-boosted trees over dense text features, with isotonic calibration.

Labelled texts are drawn once, up to a documented bound.  The lexicon holds words
and word beginnings far more common in toxic texts.  While fitting, each half of
the texts is measured with the lexicon of the other half, so the trees see hits
as they occur in new texts; a quarter is kept for calibration.  The small fitted
model then scores every whole text in one pass without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, functions as F

from tidemark.session import cut_lineage, ship_library

FIT_ROWS = 24_000        # labelled texts used for fitting, whatever the corpus size
LEXICON_WORDS = 2_000    # most telling words kept
MIN_TEXTS, MIN_RATIO = 3, 20.0
STEM = 5                 # letters of a word beginning

FEATURES = ["words", "hits", "hit_density", "hit_closeness", "near_second_person", "second_person",
            "capitals", "shouted", "punctuation", "exclamations", "obfuscated"]

# second-person pronouns in English, German, French and Spanish
SECOND_PERSON = frozenset("""you your yours yourself yourselves ur du dich dir dein deine deinen ihr euch euer
    tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros""".split())

# digits and signs written in place of letters
_PLAIN = str.maketrans("01345789@$!|+", "oieastbgasilt")
_EDGES = ".,;:!?\"'()[]{}<>«»“”‘’…-*_~"


def text_words(text: str | None) -> list[str]:
    return [w for w in (w.strip(_EDGES) for w in text.lower().split()) if w] if text else []


def plain_word(word: str) -> str:
    """A word with letters restored where digits or signs stand among letters."""
    if word.isalpha() or not any(c.isalpha() for c in word):
        return word
    return "".join(c for c in word.translate(_PLAIN) if c.isalpha())


def word_forms(word: str) -> tuple[str, ...]:
    """Lexicon entries that a word may match: itself, and its beginning if it is longer."""
    plain = plain_word(word)
    return (plain, plain[:STEM] + "*") if len(plain) > STEM else (plain,)


def count_near(hits: list[int], others: list[int], reach: int = 5) -> int:
    """How many of ``hits`` have one of ``others`` within ``reach``; both are sorted."""
    near = at = 0
    for hit in hits:
        while at < len(others) and others[at] < hit - reach:
            at += 1
        near += at < len(others) and others[at] <= hit + reach
    return near


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The dense features of one whole text, in the order of ``FEATURES``."""
    text = text or ""
    words = text_words(text)
    n = max(1, len(words))
    hits, you, weight, odd = [], [], 0.0, 0
    for i, w in enumerate(words):
        if not w.isalpha():
            p = plain_word(w)
            odd += p != w and len(p) > 2 and any(c.isdigit() or c in "@$!|+*" for c in w)
            w = p
        found = lexicon.get(w) or (lexicon.get(w[:STEM] + "*") if len(w) > STEM else None)
        if found:
            hits.append(i)
            weight += found
        elif w in SECOND_PERSON:
            you.append(i)
    near = count_near(hits, you)
    gap = min((b - a for a, b in zip(hits, hits[1:])), default=n)
    chars = max(1, len(text))
    marks = sum(map(text.count, ".,;:!?"))
    shouted = sum(w.isupper() and len(w) > 2 for w in text.split())
    upper = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return [math.log1p(len(words)), weight, weight / n, 1 / (1 + gap) if len(hits) > 1 else 0.0,
            near / max(1, len(hits)), len(you) / n, upper / chars, shouted / n, marks / chars,
            text.count("!") / chars, odd / n]


def with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """Replace ``text`` by its features; all other columns pass through."""
    keep = [c for c in docs.columns if c != "text"]

    def measure(batches):
        for batch in batches:
            rows = [text_features(t.as_py(), lexicon) for t in batch.column("text")]
            cols = list(zip(*rows)) if rows else [[] for _ in FEATURES]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [pa.array(c, pa.float64()) for c in cols],
                                             keep + FEATURES)

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(keep).schema)
    return docs.mapInArrow(measure, kept + ", ".join(f"{f} double" for f in FEATURES))


def find_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Words with their log odds of standing in a toxic text, by the number of texts that hold them."""
    def distinct(batches):
        for batch in batches:
            counts = Counter((w, y.as_py()) for t, y in zip(batch.column("text"), batch.column("label"))
                             for w in {form for w in set(text_words(t.as_py())) for form in word_forms(w)})
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in counts], pa.string()), pa.array([y for _, y in counts], pa.int32()),
                 pa.array(list(counts.values()), pa.int64())], ["word", "label", "n"])

    totals = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    words = labelled.select("text", "label").mapInArrow(distinct, "word string, label int, n long").groupBy("word").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("good"))
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (clean + 1))
    best = words.where(F.col("bad") >= MIN_TEXTS).withColumn("odds", odds).where(F.col("odds") >= math.log(MIN_RATIO)) \
        .orderBy(F.desc(F.col("odds") * F.col("bad")), "word").limit(LEXICON_WORDS)
    return {r["word"]: r["odds"] for r in best.collect()}


class ToxicityModel:
    """A fitted scorer; ``score`` adds a ``score`` column from 0 to 1."""

    def __init__(self, lexicon, trees=None, calibration=None, share=0.0):
        self.lexicon, self.trees, self.calibration, self.share = lexicon, trees, calibration, share

    def raw(self, featured: DataFrame) -> DataFrame:
        vector = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(featured)
        return self.trees.transform(vector).withColumn("_raw", vector_to_array("probability")[1])

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the ``text`` of every row; the text itself is not returned, other columns are."""
        keep = [c for c in docs.columns if c not in ("text", "score")]
        if self.trees is None:
            return docs.select(*keep, F.lit(float(self.share)).alias("score"))
        renamed = docs.select(F.struct(*keep).alias("_row"), F.col("text").cast("string").alias("text"))
        scored = self.calibration.transform(self.raw(with_features(renamed, self.lexicon)))
        return scored.select("_row.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "_score")).alias("score"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on up to ``fit_rows`` labelled texts, drawn by a hash of their ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1; rows with a null are left out).  Where either class is
    missing the model gives every text the share of toxic labels (0 without
    labels).  Null texts count as empty.
    """
    ship_library(docs.sparkSession)
    drawn = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    rows = cut_lineage(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id")
                       .select("*", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).alias("half"),
                               (F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(4)) == 0).alias("calibrates")))
    counts = {(r["half"], r["calibrates"], r["label"]): r["count"] for r in rows.groupBy("half", "calibrates", "label").count().collect()}
    toxic, total = sum(n for (*_, y), n in counts.items() if y), sum(counts.values())
    if any({y for (_, c, y) in counts if c == part} != {0, 1} for part in (True, False)):
        return ToxicityModel({}, share=toxic / total if total else 0.0)
    model = ToxicityModel(find_lexicon(rows))
    measured = [with_features(rows.where(F.col("half") == half).select("calibrates", F.col("label").cast("double"), "text"),
                              find_lexicon(rows.where(F.col("half") != half))) for half in (0, 1)]
    featured = cut_lineage(measured[0].union(measured[1]).coalesce(4))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(featured)
    model.trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=15, maxDepth=3, stepSize=0.3, seed=7) \
        .fit(vector.where("not calibrates"))
    model.calibration = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="_score") \
        .fit(model.raw(featured.where("calibrates")))
    return model
