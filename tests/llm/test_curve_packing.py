"""Packed sequences: every id once, full sequences, and neighbours that share words."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import curve_packing as packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, place int, ids string"


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    keys = packing.hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def corpus():
    draw = random.Random(1)
    words = ["Ünder", "the", "harbour's", "12345", "é", "<|endoftext|>", "a\nb", "ΟΔΟΣ", "", "日本語", "it's!?", "́x"]
    rows = [(k, " ".join(draw.choice(words) for _ in range(draw.randrange(0, 40))), 1, "x") for k in range(300)]
    return rows + [(900, None, 1, None), (901, "", 1, None), (None, "no name", 1, None), (7, "again", 1, None), (902, "long text " * 3000, 1, None)]


def test_every_id_lies_in_one_piece(spark):
    rows = corpus()
    got = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), FILE, end_id=1, length=256).collect()
    library = Tokenizer.from_file(FILE)
    want = sorted(([*library.encode(t or "", add_special_tokens=False).ids, 1] for _, t, _, _ in rows), key=str)
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length > 0
        sequences[r.sequence_id].append(r)
        documents[r.doc_id, r.doc_tokens].append(r)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        size = sum(r.length for r in pieces)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert size <= 256 and size & (size - 1) == 0
    rebuilt = []
    for (_, size), pieces in documents.items():
        pieces.sort(key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert len(ids) == size
        rebuilt.append(ids)
    assert sorted(rebuilt, key=str) == want


def test_neighbours_share_words(spark):
    draw = random.Random(3)
    topics = [[f"{a}{b}" for a in part for b in "aeiou"] for part in ("bcd", "fgh", "klm", "npr")]
    rows = [(k, " ".join(draw.choices(topics[k % 4], k=80)), 1, None) for k in range(400)]
    placed = packing.place_documents(spark.createDataFrame(rows, SCHEMA), FILE, 1).orderBy("place").collect()
    same = sum(a.doc_id % 4 == b.doc_id % 4 for a, b in zip(placed, placed[1:]))
    assert same > 300


def test_no_rows_give_no_pieces(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), FILE, 1).count() == 0
