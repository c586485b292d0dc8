"""Aligned tokens against a plain walk over bytes, and corpus-wide counts against a dictionary."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm import token_alignment as alignment
from tidemark.llm.stretches import byte_symbols

BYTEWISE, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, links string, n_a int"


def plain_groups(texts):
    """Groups of each text, from the libraries' ids of the whole text."""
    bytewise, pieces = Tokenizer.from_file(BYTEWISE), SentencePieceProcessor(model_file=PIECES)
    bytewise.encode_special_tokens = True
    values = {s: bytes([k]) for k, s in enumerate(byte_symbols())}
    for text in texts:
        if not text:
            yield []
            continue
        tokens = []
        for i in bytewise.encode(" " + text, add_special_tokens=False).ids:
            tokens.append((0, i, b"".join(values[c] for c in bytewise.id_to_token(i))))
        for i in pieces.encode(text):
            piece = pieces.id_to_piece(i)
            tokens.append((1, i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
        joined = [b"".join(t[2] for t in tokens if t[0] == side) for side in (0, 1)]
        if joined != [(" " + text).encode()] * 2:
            yield []
            continue
        ends, cuts = [[], []], []
        for side in (0, 1):
            at = 0
            for _, i, raw in (t for t in tokens if t[0] == side):
                at += len(raw)
                ends[side].append((at, i))
        cuts = sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]})
        yield [tuple([i for e, i in ends[side] if low < e <= high] for side in (0, 1)) for low, high in zip([0, *cuts], cuts)]


def corpus():
    draw = random.Random(5)
    parts = ["the", "harbour's", "<|endoftext|>", "é", "▁", "日本語", "x\ny", "\n", "\n\n", "", "1234567", "naïve", "\x00", "</s>", "🙂", "don't", "　"]
    rows = [(k, " ".join(draw.choice(parts[:4] if k % 2 else parts) for _ in range(draw.randrange(1, 12))), "x", 1) for k in range(400)]
    return rows + [(900, None, None, 1), (901, "", None, 1), (None, "no name", None, 1), (3, "again the", None, 1), (902, "a long text " * 4000, None, 1)]


@pytest.mark.parametrize("frequent", [1 << 20, 20, 0])
def test_alignment_equals_a_plain_walk(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_LINKS", frequent)
    rows = corpus()
    folder = alignment.aligned_folder(spark.createDataFrame(rows, SCHEMA).repartition(4), BYTEWISE, PIECES)
    got = alignment.score_links(spark, folder)
    all_groups = list(plain_groups([r[1] for r in rows]))
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in all_groups]
    docs = Counter(pair for found in links for pair in found)
    most = Counter()
    for (x, _), n in docs.items():
        most[x] = max(most[x], n)
    want = []
    for (name, *_), groups, found in zip(rows, all_groups, links):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        want.append((name, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(found.values()),
                     sum(n for pair, n in found.items() if docs[pair] == most[pair[0]]), sum(n * docs[pair] for pair, n in found.items()),
                     hashlib.sha256(text.encode()).hexdigest() if text else ""))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sum(not groups for groups in all_groups) > 2
    assert sorted(map(tuple, got.select(columns).collect()), key=str) == sorted(want, key=str)


def test_no_rows(spark):
    folder = alignment.aligned_folder(spark.createDataFrame([], SCHEMA), BYTEWISE, PIECES)
    assert alignment.score_links(spark, folder).count() == 0
