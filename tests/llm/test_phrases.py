"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tidemark.llm import phrases

SCHEMA = "doc_id long, text string, lang string, rank int"


def plain(rows, min_count, top, percent):
    counts, totals = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if a >= min_count and len(p) > 2}
    out = []
    for (lang, *words), a in frequent.items():
        if any(p[0] == lang and len(p) > len(words) + 1 and 100 * b >= percent * a
               and any(list(p[i:i + len(words)]) == words for i in range(1, len(p))) for p, b in frequent.items()):
            continue
        cuts = [(2_000_000 * a // (counts[lang, *words[:k]] + counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.append((lang, " ".join(words), a, counts[lang, *words[:k]], counts[lang, *words[k:]], totals[lang], score))
    ranked = []
    for lang in totals:
        mine = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        ranked += [(r[0], k + 1, *r[1:]) for k, r in enumerate(mine[:top])]
    return sorted(ranked)


def corpus():
    draw = random.Random(4)
    vocabulary = ["the", "of", "New", "york", "été", "x\x1cy", "\x00", "a-b", "İ", "zz"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " ? "]
    rows = [(k, "".join(draw.choice(vocabulary) + draw.choice(marks) for _ in range(60)), draw.choice(["en", "de", None, "und"]), 7) for k in range(60)]
    same = "one two three four five six"
    return rows + [(100, None, "en", 1), (101, "", None, 1), (None, " . ", "fr", 1)] + [(200, same, "en", 1)] * 9


@pytest.mark.parametrize("top, trie_size, block", [(1000, 1 << 20, 1 << 13), (5, 40, 7)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, top, trie_size, block):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_size)
    monkeypatch.setattr(phrases, "BLOCK", block)
    rows = corpus()
    got = phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3), min_count=6, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = plain(rows, 6, top, 80)
    assert len(want) > 10
    assert sorted(map(tuple, got.collect())) == want


def test_no_rows_give_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_blocks_are_stored_in_small_row_groups(spark):
    docs = spark.range(0, 600, 1, 1).selectExpr("id AS doc_id", "repeat('some words. ', 3000) AS text", "'en' AS lang")
    blocks = phrases.stored_blocks(docs)
    assert blocks.agg({"words": "sum"}).first()[0] == 3_600_000
    files = [pq.ParquetFile(name.removeprefix("file:").replace("//", "")) for name in blocks.inputFiles()]
    sizes = [file.read_row_group(k, ["keys"]).nbytes for file in files for k in range(file.num_row_groups)]
    assert sum(sizes) > 8 * 3_600_000 and max(sizes) < 10_000_000


def test_trie_counts_overlapping_runs_of_a_large_alphabet():
    draw = np.random.default_rng(2)
    words = draw.integers(1, 3000, 20_000).astype(np.uint64) * np.uint64(1 << 40)
    wanted = {tuple(words[i:i + n]) for i in range(0, 15_000, 3) for n in (1, 2, 4)}
    wanted = [np.array(p, np.uint64) for p in sorted(wanted)]
    seen = Counter(tuple(words[i:i + n]) for n in (1, 2, 4) for i in range(len(words) - n + 1))
    assert phrases.PhraseTrie(wanted).counts(words).tolist() == [seen[tuple(p)] for p in wanted]
