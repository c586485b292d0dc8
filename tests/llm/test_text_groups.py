"""Near copies, benchmark leaks, licence notices and toxicity on small built texts."""

import itertools
import random

import pytest

import corpus_pipeline
from tidemark.llm import contamination, licences, minhash, toxicity
from tidemark.operators.components import connected_components

WORDS = [f"w{i}" for i in range(3000)]


def prose(rng, n):
    return [rng.choice(WORDS) for _ in range(n)]


def edited(rng, words, changes):
    words = list(words)
    for i in rng.sample(range(len(words)), changes):
        words[i] = rng.choice(WORDS)
    return words


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def brute_groups(texts, n, percent):
    sets = {i: shingles(t, n) for i, t in texts}
    low = {i: i for i in sets}

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            low[y] = x
    return {i: root(i) for i in sets}


@pytest.mark.parametrize("block", [1000, 25])
def test_near_duplicates_match_all_pairs(spark, block):
    """A group of near copies around the threshold, also when it must be cut into blocks."""
    rng = random.Random(3)
    base = prose(rng, 120)
    texts = [" ".join(edited(rng, base, rng.randint(0, 8))) for _ in range(90)] + [" ".join(prose(rng, 80)) for _ in range(30)]
    texts += [texts[0], texts[0].upper(), "", None, " \t\n", "one two", "One  two", "one", "\u00e9\u00a0b c"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_shingles string")
    got = {r.doc_id: r for r in minhash.near_duplicates(docs, 3, 85, block=block).collect()}
    assert {i: r.component_id for i, r in got.items()} == brute_groups(rows, 3, 85)
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(shingles(t, 3)) for i, t in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_duplicates_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect())
    assert got == [(0, None, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_pipeline_keeps_one_row_of_each_document(spark):
    rows = [(1, "a b c d e f", "x"), (2, "a b c d e f", "x"), (3, "other words stand in this one", "x"), (4, None, "x"),
            (None, "a text without id", "x"), (None, "another text without id", "x"), (None, None, "x")]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, lang string").union(
        spark.createDataFrame([(5, "this document stands here only once", "x")], "doc_id long, text string, lang string"))
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted(rows[:1] + rows[2:] + [(5, "this document stands here only once", "x")], key=str)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 199)]
    got = dict(connected_components(spark.createDataFrame(links, "x long, y long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 199: 199, 200: 199}


def test_contamination_finds_edited_copies(spark):
    rng = random.Random(5)
    items = [prose(rng, n) for n in (14, 30, 60)]
    common = ["of", "the", "one"] * 3
    plain = [" ".join(prose(rng, 200) + common) for _ in range(20)]
    leaks = [" ".join(prose(rng, 50) + item + prose(rng, 50)) for item in items]
    changed = [edited(rng, items[1], 4), items[2][:20] + ["new"] * 3 + items[2][20:], items[2][:30] + items[2][34:]]
    texts = plain + leaks + [" ".join(prose(rng, 9) + c).title() + "!" for c in changed] + [None, "", items[0][0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(i, ", ".join(t)) for i, t in enumerate(items)] + [(8, None), (9, "two words"), (10, "of the one of the one")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in contamination.find_contamination(docs, bench).where("item_id < 8").collect()}
    assert set(got) == {(20, 0), (21, 1), (22, 2), (23, 1), (24, 2), (25, 2)}
    assert got[21, 1].score == 1 and (got[21, 1].first_word, got[21, 1].end_word) == (50, 80)
    assert 0.7 < got[23, 1].score < 1
    assert contamination.find_contamination(docs.limit(0), bench).count() == 0
    assert contamination.find_contamination(docs, bench.limit(0)).count() == 0


def test_exact_copies_do_not_hide_edited_ones(spark):
    """Copies that keep under half of an item's word runs, beside exact copies of it."""
    rng = random.Random(6)
    item = prose(rng, 30)
    changed = [f"new{i}" if i % 5 == 4 else w for i, w in enumerate(item)]
    stretched = [w for i, pair in enumerate(zip(item[::2], item[1::2])) for w in (*pair, f"more{i}")]
    texts = [prose(rng, 40) + t + prose(rng, 40) for t in (item, item, changed, stretched)] + [prose(rng, 200)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: round(r.score, 2) for r in contamination.find_contamination(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()}
    assert got == {0: 1.0, 1: 1.0, 2: 0.72, 3: 0.77}


def test_every_alignment_that_reaches_the_score_is_found():
    import numpy as np
    rng = np.random.default_rng(2)
    items = [(i, rng.integers(0, 9, rng.integers(6, 14)).astype(np.uint64)) for i in range(8)]
    index = contamination.ItemIndex(items, 0.6)
    for _ in range(100):
        words = rng.integers(0, 12, 40).astype(np.uint64)
        best = {i: contamination.align(item, words)[0] / (2 * len(item)) for i, item in items}
        got = {}
        for i, score, *_ in index.find(words):
            got[i] = max(score, got.get(i, 0))
        assert got == {i: s for i, s in best.items() if s >= 0.6}


def brute_align(item, words):
    table = [[0] * (len(words) + 1) for _ in range(len(item) + 1)]
    for i, j in itertools.product(range(1, len(item) + 1), range(1, len(words) + 1)):
        table[i][j] = max(0, table[i - 1][j - 1] + (2 if item[i - 1] == words[j - 1] else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


def test_alignment_equals_the_full_table():
    import numpy as np
    rng = np.random.default_rng(1)
    for _ in range(50):
        item, words = rng.integers(0, 5, 12).astype(np.uint64), rng.integers(0, 5, 30).astype(np.uint64)
        assert contamination.align(item, words)[0] == brute_align(item, words)


def test_licence_notices(spark):
    mit = licences.TEXTS["MIT"]
    texts = ["Some words here.\nLicensed under the Apache License, Version 2.0.\nMore words.", "# released under the MIT license",
             "Copyright (c) 2020 A. Writer\n\n" + mit, "The licence of the house was under the version of the story.", None, "", "All rights reserved."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licence string")
    got = {(r.doc_id, r.licence, r.first_line) for r in licences.scan_licences(docs).collect()}
    assert got == {(0, "Apache-2.0", 1), (1, "MIT", 0), (2, "MIT", 2), (6, "Proprietary", 0)}
    assert licences.scan_licences(docs, templates=[]).count() == 0


def test_licence_notices_within_a_line():
    tool = licences.Templates(tuple(licences.standard_templates()), 0.85)
    line = "The code in this folder is licensed under the Apache License, Version 2.0, and the data is free to use."
    assert [(h[0], h[2:]) for h in tool.scan("First.\n" + line)] == [("Apache-2.0", (1, 2, 7, 15))]
    mit = " ".join(licences.TEXTS["MIT"].split())
    words = len(licences.plain_words(mit))
    page = f"Some page with words before it {mit} Then came more words. It was released under the ISC License by its writer. {mit}"
    got = tool.scan(page)
    assert [(h[0], round(h[1], 2)) for h in got] == [("MIT", 1), ("ISC", 1), ("MIT", 1)]
    assert got[0][4:] == (6, 6 + words)


@pytest.fixture(scope="module")
def licence_tool():
    return licences.Templates(tuple(licences.standard_templates()), 0.85)


@pytest.mark.parametrize("name", licences.NAMES)
def test_whole_licence_texts(licence_tool, name):
    text = (dict(licences.full_texts()) | {k: licences.TEXTS[k] for k in ("MIT", "ISC")})[name]
    words = text.split()
    words[len(words) // 3] = "changed"
    got = licence_tool.scan("A page of a book about ships. " + " ".join(words) + " The next page of the book.")
    assert [h[0] for h in got] == [name] and got[0][1] > 0.95


@pytest.mark.parametrize("name, kind, version, work", [
    ("GPL-2.0", "General", "2", "program"), ("GPL-3.0", "General", "3", "program"), ("LGPL-2.1", "Lesser General", "2.1", "library"),
    ("LGPL-3.0", "Lesser General", "3", "library"), ("AGPL-3.0", "Affero General", "3", "program")])
def test_gnu_file_headers(licence_tool, name, kind, version, work):
    header = f"""# This {work} is free software; you can redistribute it and/or modify
        # it under the terms of the GNU {kind} Public License as published by
        # the Free Software Foundation; either version {version} of the License, or
        # (at your option) any later version.
        #
        # This {work} is distributed in the hope that it will be useful,
        # but WITHOUT ANY WARRANTY; without even the implied warranty of
        # MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
        # GNU {kind} Public License for more details."""
    ends = ["", f"You should have received a copy of the GNU {kind} Public License along with this {work}. If not, see http://www.gnu.org/licenses/"]
    assert [[h[0] for h in licence_tool.scan(f"import os\n{header}\n# {end}\nx = 1")] for end in ends] == [[name], [name]]


def test_toxicity_on_held_out_texts(spark):
    """Made-up insults stand for toxic words; a third of the labelled texts is never learned from."""
    rng = random.Random(9)
    insults = ["grobnak", "vilpur", "snarfel", "dultrix"]
    rows = []
    for i in range(900):
        words = prose(rng, rng.randint(5, 120))
        toxic = i % 5 == 0
        if toxic:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in rows] + [(5000, None, "s"), (5001, "", "s")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(5000, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.fit_toxicity(docs, labels).score(docs).collect()}
    held = [(scores[i] >= 0.5, bool(y)) for i, _, y in rows if i % 3 == 0]
    assert len(scores) == 902 and all(0 <= s <= 1 for s in scores.values())
    assert sum(a == b for a, b in held) / len(held) > 0.97
    empty = toxicity.fit_toxicity(docs, labels.limit(0))
    assert {r.score for r in empty.score(docs).select("score").collect()} == {0.0}
    assert empty.score(docs.limit(0)).count() == 0


def test_obfuscated_words_are_read_plainly():
    assert toxicity.plain_word("gr0bn4k") == "grobnak" and toxicity.plain_word("2024") == "2024"


def test_second_person_nearness_counts_every_hit():
    """Made-up insults stand for toxic words."""
    near = toxicity.FEATURES.index("near_second_person")
    assert toxicity.text_features("you grobnak " * 3000, {"grobnak": 1.0})[near] == 1
    assert toxicity.text_features("you a b c d grobnak e f g h i grobnak", {"grobnak": 1.0})[near] == 0.5
    assert toxicity.text_features("grobnak a b c d you", {"grobnak": 1.0})[near] == 1
