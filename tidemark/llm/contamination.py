"""Benchmark contamination: rare word pairs find candidates, Smith-Waterman scores them.

One pass reads the corpus, and no text is shuffled: tasks hold an index of the
benchmark's rare word pairs.  An alignment that reaches the minimum score has a known
greatest length and keeps a known number of the item's pairs side by side.  The most
common pairs of an item are left out of the index, but fewer than that number, so some
rare ones always survive an edit.  Only stretches with enough of them are aligned, and
none that could reach the score is left out.  A local alignment of words scores each
stretch, so copies with changed, added or missing words still match.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.words import WordHashes, plain_words, run_keys
from tidemark.session import ship_library

MIN_SCORE = 0.6
SLICE_WORDS = 2_000_000  # benchmark words held by a task at once; a larger benchmark takes more passes
MATCH, MISS = 2, -1      # alignment scores of an equal word, and of a changed, added or missing one
MATCHES = "doc_id long, item_id long, score double, first_word long, end_word long"


class ItemIndex:
    """Rare word pairs of benchmark items, to look up the stretches of a text that may hold one."""

    def __init__(self, items: list[tuple[int, np.ndarray]], min_score: float):
        self.min_score = min_score
        self.ids, self.items = [i for i, _ in items], [words for _, words in items]
        n = np.array([len(words) for words in self.items], np.int64)
        # m equal words and x misses score 2m - x >= 2 * min_score * n with m <= n: so x is bounded, and
        # m - x - 1 of the equal words or more directly follow another one
        self.span = np.floor(n * (3 - 2 * min_score) + 1e-9).astype(np.int64)
        self.need = np.maximum(np.ceil(n * (2 * min_score - 1) - 1e-9).astype(np.int64) - 1, 1)
        pairs = [np.unique(run_keys(words, 2), return_counts=True) for words in self.items]
        known, items_with = np.unique(np.concatenate([keys for keys, _ in pairs]), return_counts=True)
        pairs = [self._rare(k, keys, times, items_with[np.searchsorted(known, keys)]) for k, (keys, times) in enumerate(pairs)]
        keys, owner = np.concatenate(pairs), np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
        order = np.argsort(keys, kind="stable")
        self.owner = owner[order]
        self.keys, self.first, self.count = np.unique(keys[order], return_index=True, return_counts=True)

    def _rare(self, item: int, keys: np.ndarray, times: np.ndarray, items_with: np.ndarray) -> np.ndarray:
        """Pairs of an item without those that most items share; half of what an alignment keeps stays needed."""
        common = np.argsort(-items_with, kind="stable")
        common = common[items_with[common] > 1]
        places = np.cumsum(times[common])
        left_out = np.searchsorted(places, self.need[item] // 2, side="right")
        if left_out:
            self.need[item] -= places[left_out - 1]
        return np.delete(keys, common[:left_out])

    def stretches(self, words: np.ndarray):
        """Item number, start and end of each stretch with enough rare pairs of an item."""
        keys = run_keys(words, 2)
        spot = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        at = np.flatnonzero(self.keys[spot] == keys)
        count = self.count[spot[at]]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        item, at = self.owner[np.repeat(self.first[spot[at]], count) + step], np.repeat(at, count)
        order = np.argsort(item, kind="stable")
        item, at = item[order], at[order]
        last = np.arange(len(item)) + self.need[item] - 1
        inside = last < len(item)
        item_from, at_from, last = item[inside], at[inside], last[inside]
        near = (item[last] == item_from) & (at[last] - at_from <= self.span[item_from] - 2)
        item, start, end = item_from[near], at[last[near]] + 2 - self.span[item_from[near]], at_from[near] + self.span[item_from[near]]
        # stretches of one item that overlap become one
        new = np.flatnonzero(np.concatenate([[True], (item[1:] != item[:-1]) | (start[1:] > end[:-1])])) if len(item) else np.empty(0, np.int64)
        ends = np.concatenate([new[1:], [len(item)]]) - 1 if len(new) else new
        return zip(item[new].tolist(), np.maximum(start[new], 0).tolist(), end[ends].tolist())

    def find(self, words: np.ndarray) -> list[tuple[int, float, int, int]]:
        """item_id, score, first word and end word of the best match in each stretch."""
        out = []
        for number, start, end in self.stretches(words):
            item, part = self.items[number], words[start:end]
            if np.isin(item, part).sum() < self.min_score * len(item):      # no alignment can reach the score
                continue
            best, stop = align(item, part)
            if best >= self.min_score * MATCH * len(item):
                length = align(item[::-1], part[:stop][::-1])[1]
                out.append((self.ids[number], best / (MATCH * len(item)), start + stop - length, start + stop))
        return out


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of an item within a stretch, and the word after the aligned part."""
    steps = np.arange(len(words) + 1) * -MISS
    row, best, end = np.zeros(len(words) + 1, np.int64), 0, 0
    for w in item:
        new = np.maximum(row + MISS, 0)
        np.maximum(new[1:], row[:-1] + np.where(words == w, MATCH, MISS), out=new[1:])
        row = np.maximum.accumulate(new + steps) - steps      # words of the stretch that the item lacks
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def _indexes(items: DataFrame, min_score: float, min_words: int):
    """Indexes over the benchmark's items, each of a bounded number of words."""
    cache, part, size = WordHashes(), [], 0
    for row in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and text is not null").toLocalIterator():
        words = cache.of(plain_words(row[1]))
        if len(words) < max(min_words, 2):
            continue
        part.append((row[0], words))
        size += len(words)
        if size >= SLICE_WORDS:
            yield ItemIndex(part, min_score)
            part, size = [], 0
    if part:
        yield ItemIndex(part, min_score)


def _matches(texts: DataFrame, index) -> DataFrame:
    """Matches of the items of one broadcast index."""
    def match(batches):
        cache = WordHashes()
        for batch in batches:
            rows = [(doc_id, *hit) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for hit in index.value.find(cache.of(plain_words(text.as_py())))]
            cols = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, kinds)], ["doc_id", "item_id", "score", "first_word", "end_word"])

    return texts.mapInArrow(match, MATCHES)


def find_contamination(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, min_words: int = 3) -> DataFrame:
    """Texts that hold a benchmark item, exactly or edited.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns one row per document and item:
    ``doc_id``, ``item_id``, ``score`` (1 for an exact copy; each changed word of
    n costs 1.5 / n) and the words ``first_word`` to ``end_word`` (exclusive) of
    the best match.  Case and punctuation do not count.

    Null or empty texts match nothing, and neither do items of fewer than
    ``min_words`` words (two at least).  Rows without doc_id are left out.  Every match with a score of ``min_score`` or
    more is found if it keeps two neighbouring words of the item; above 0.5 it
    must, unless the item has at most 1 / (2 * min_score - 1) words.  Repeated
    rows count once.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null and text is not null")
    found = [_matches(texts, spark.sparkContext.broadcast(index)) for index in _indexes(items, min_score, min_words)]
    best = F.max(F.struct("score", F.negative("first_word").alias("first"), "end_word")).alias("best")
    return reduce(DataFrame.union, found or [spark.createDataFrame([], MATCHES)]).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.score", F.negative("best.first").alias("first_word"), "best.end_word")
