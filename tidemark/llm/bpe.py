"""Byte-pair encoding of whole texts by walking a trie of their distinct words.

Every prefix of a word has one last token, and the encoding of a prefix is the
encoding of the shorter prefix before that token plus the token itself.  So the
distinct words of a batch are visited in sorted order, which is the depth-first
order of their trie: the last-token states of the prefix that a word shares with
the one before it are already on the stack, and of the rest only those are
computed that a later token asks for.

Reads the vocabulary, merges, normaliser and special tokens of a tokenizer file
whose words end in a suffix such as ``</w>``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from tidemark.llm.stretches import PlainWords, RecentCache, byte_symbols
from tidemark.session import ship_library

STRETCH_CACHE = 150_000  # encoded stretches between spaces kept by one worker, twice over
WORD_CACHE = 100_000     # encoded words, likewise
BATCH = 500              # rows converted together, at most
BATCH_BYTES = 2 << 20    # their size, unless a single row is larger
PAIR_CACHE = 150_000     # judged pairs of neighbouring tokens kept by one worker
DEEP = 200               # characters of a word from which its prefixes are judged in order, not one from within another


class TrieEncoder:
    """Encodes words with the merges of a tokenizer file given as JSON text."""

    def __init__(self, spec: str):
        config = json.loads(spec)
        model = config["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.vocab = {t: i.to_bytes(4, "little") for t, i in model["vocab"].items()}
        one = {t: t for t in self.vocab}        # every token is held as one string, however often it is named
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(one.get(a, a), one.get(b, b)): k for k, (a, b) in enumerate(pairs)}
        bare = config | {"added_tokens": [], "post_processor": None, "model": model | {"vocab": {}, "merges": []}}
        self.normalizer = Tokenizer.from_str(json.dumps(bare)).normalizer
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.cut_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.plain = PlainWords(spec)
        self.symbols = byte_symbols()
        self.made_by = {a + b: (rank, (a, b)) for (a, b), rank in self.ranks.items()}
        atom = (0, ("", ""))
        self.made_by = {t: self.made_by.get(t, atom) for t in self.vocab}
        self.edges: tuple[dict, dict] = ({}, {})
        self.usable = {t: t for t in self.vocab if self.whole(t)}
        self.longest = max(map(len, self.usable))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words = RecentCache(WORD_CACHE)
        self.stretches = RecentCache(STRETCH_CACHE)

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply merges in order of rank until none fits."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(p, len(self.ranks)), k) for k, p in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols = symbols[:at] + [symbols[at] + symbols[at + 1]] + symbols[at + 2:]
        return symbols

    def whole(self, token: str) -> bool:
        """Whether merging the characters of a token gives that token."""
        stem = token.removesuffix(self.suffix) if self.suffix and token != self.suffix else token
        return self.merge([*stem[:-1], stem[-1] + token[len(stem):]]) == [token]

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stands at a token's left (0) or right (1) edge while it is merged, each with the rank that ends it."""
        chain = self.edges[side].get(token)
        if chain is None:
            chain, part, ends = [], token, len(self.ranks)
            while part:
                chain.append((part, ends))
                ends, part = self.made_by[part][0], self.made_by[part][1][side]
            self.edges[side][token] = chain
        return chain

    def follows(self, before: str, token: str) -> bool:
        """Whether ``token`` stays a token of its own after ``before`` ("" at a word's start).

        It does unless some piece at the end of one and some piece at the start
        of the other merge before either is used up; of equal merges the left
        one comes first.
        """
        if not before:
            return True
        get, none = self.ranks.get, len(self.ranks)
        for x, x_ends in self.edge(before, 1):
            for y, y_ends in self.edge(token, 0):
                rank = get((x, y), none)
                if rank < x_ends and rank <= y_ends and rank < none:
                    return False
        return True

    def last_token(self, word: str, end: int, states: list[str | None], ending: str = "") -> str:
        """Last token of the first ``end`` characters; ``states`` holds those of shorter prefixes, found when first asked for."""
        usable, pairs = self.usable, self.pairs
        for start in range(max(0, end - self.longest), end):
            token = word[start:end] + ending
            if token in usable:
                before = states[start]
                if before is None:
                    before = states[start] = self.last_token(word, start, states)
                token = usable[token]
                pair = before, token
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self.follows(*pair)
                if fits:
                    return token
        raise ValueError(f"no token of the vocabulary ends {word[:end]!r}")

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, found depth first through their trie; those of special tokens are given."""
        done = {w: self.special[w].to_bytes(4, "little") for w in words if w in self.special}
        plain = {"".join(map(self.symbols.__getitem__, w.encode())): w for w in words if w not in done}
        states, previous = [""], ""
        for word in sorted(plain):
            shared = 0
            for x, y in zip(word, previous):
                if x != y:
                    break
                shared += 1
            del states[shared + 1:]
            states += [None] * (len(word) - shared)
            if len(word) > DEEP:
                for end in range(shared + 1, len(word)):
                    states[end] = self.last_token(word, end, states)
            previous = word
            ids, end, token = [], len(word), self.last_token(word, len(word), states, self.suffix)
            while end:
                ids.append(self.vocab[token])
                end -= len(token) - (len(self.suffix) if end == len(word) else 0)
                token = states[end]
            done[plain[word]] = b"".join(ids[::-1])
        return [done[w] for w in words]

    def pieces(self, stretch: str) -> list[str]:
        """Words and special tokens of a stretch, in order."""
        if self.plain.covers(stretch):
            return self.plain.cut(stretch)
        out, at = [], 0
        for m in self.cut_special.finditer(stretch):
            out += self._words(stretch[at:m.start()]) + [m[0]]
            at = m.end()
        return out + self._words(stretch[at:])

    def _words(self, part: str) -> list[str]:
        return self.plain.pattern.findall(self.normalizer.normalize_str(part)) if part else []

    def _encode_stretches(self, stretches: list[str]) -> list[bytes]:
        cut = list(map(self.pieces, stretches))
        ids = self.words.look_up([w for words in cut for w in words], self.encode_words)
        ends = list(accumulate(map(len, cut), initial=0))
        return [b"".join(ids[x:y]) for x, y in zip(ends, ends[1:])]

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers.

        No token, and no step of the normaliser, reaches over a space, so what
        stands between spaces is normalised and cut only once.
        """
        split = [t.split(" ") if t else [] for t in texts]
        ids = self.stretches.look_up([s for stretches in split for s in stretches], self._encode_stretches)
        if len(self.pairs) > PAIR_CACHE:
            self.pairs.clear()
        ends = list(accumulate(map(len, split), initial=0))
        return [b"".join(ids[x:y]) for x, y in zip(ends, ends[1:])]


class Decoder:
    """Gives token ids back as text; holds nothing but the tokens."""

    def __init__(self, spec: str):
        config = json.loads(spec)
        special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.tokens = {i: t for t, i in (config["model"]["vocab"] | special).items()}

    def decode(self, ids: bytes | None) -> str:
        """The tokens with single spaces between, as the file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(spec: str) -> TrieEncoder:
    """One encoder per Python worker, so its caches serve all tasks there."""
    return TrieEncoder(spec)


@lru_cache(maxsize=2)
def decoder(spec: str) -> Decoder:
    return Decoder(spec)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``text`` by ``ids``, the token ids of the whole text (binary, little-endian uint32).

    All other columns and all rows are kept.  A null or empty text has no ids;
    special tokens written out in a text are encoded as such.  Texts are encoded
    where they are read, a few at a time: nothing is shuffled.
    """
    return _replace(docs, "text", "ids", "binary", tokenizer_file, lambda spec, texts: encoder(spec).encode_batch(texts))


def decode_ids(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``; null ids decode to an empty text."""
    return _replace(docs, "ids", "decoded", "string", tokenizer_file, lambda spec, rows: list(map(decoder(spec).decode, rows)), keep_source=True)


def small_parts(column: pa.Array, rows: int | None = None, size_limit: int | None = None) -> Iterator[tuple[int, int]]:
    """Start and length of runs of rows that are few and small enough to be converted together."""
    rows, size_limit = rows or BATCH, size_limit or BATCH_BYTES
    start = held = 0
    for at, size in enumerate(pc.fill_null(pc.binary_length(column), 0).to_pylist()):
        if at > start and (at - start == rows or held + size > size_limit):
            yield start, at - start
            start, held = at, 0
        held += size
    if start < len(column):
        yield start, len(column) - start


def _replace(docs: DataFrame, source: str, target: str, kind: str, tokenizer_file: str, convert, keep_source: bool = False) -> DataFrame:
    ship_library(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    keep = [c for c in docs.columns if c != target and (keep_source or c != source)]
    kept_at = keep.index(source) if keep_source else None   # a source that stays is sent to the workers once

    def run(batches):
        for batch in batches:
            rows = batch.column(0)
            column = batch.column(1) if kept_at is None else rows.field(kept_at)
            for start, length in small_parts(column):
                done = convert(shared.value, column.slice(start, length).to_pylist())
                yield pa.RecordBatch.from_arrays([rows.slice(start, length), pa.array(done, pa.binary() if kind == "binary" else pa.string())],
                                                 ["_row", target])

    packed = docs.select(F.struct(*keep).alias("_row"), *([] if keep_source else [F.col(source).alias("_in")]))
    return packed.mapInArrow(run, f"_row {packed.schema['_row'].dataType.simpleString()}, {target} {kind}").select("_row.*", target)
