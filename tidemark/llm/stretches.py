"""Work done once for what stands between two spaces, and looked up from then on."""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

TOGETHER = 1000       # new stretches encoded in one call
PLAIN = "\t-\r!-~\u00a1-\u012f\u0131-\u024f"      # characters that only lower-casing changes
MARK = "\x01"         # a word that ends a stretch while many are cut together


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    table = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}
    return [table[b] for b in range(256)]


SYMBOLS = "".join(byte_symbols())


class RecentCache:
    """Dictionary in two generations: when the newer one is full, what the older one holds and nobody asked for is forgotten.

    A generation is full with ``limit`` keys, or with keys of ``CHARS`` times as many
    characters: text without spaces has long stretches.
    """

    CHARS = 16

    def __init__(self, limit: int):
        self.limit = limit
        self.chars = 0
        self.recent: dict = {}
        self.older: dict = {}

    def look_up(self, keys: list, make: Callable[[list], Iterable]) -> list:
        """Value of each key; ``make`` gives those of keys not known."""
        found = list(map(self.recent.get, keys))
        missing = {k for k, v in zip(keys, found) if v is None}
        if missing:
            fresh = {k: self.older[k] for k in missing if k in self.older}
            new = list(missing.difference(fresh))
            fresh.update(zip(new, make(new)))
            self.recent.update(fresh)
            found = [fresh[k] if v is None else v for k, v in zip(keys, found)]
            self.chars += sum(map(len, fresh))
            if len(self.recent) > self.limit or self.chars > self.limit * self.CHARS:
                self.older, self.recent, self.chars = self.recent, {}, 0
        return found


class PlainWords:
    """Cuts stretches into normalised words without the library, where only lower-casing changes them.

    That holds for visible ASCII and the precomposed Latin letters after it.  The file
    must lower-case, and name the pattern of a word first among its pre-tokenizers.
    """

    def __init__(self, spec: str):
        config = json.loads(spec)
        self.pattern = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        specials = [re.escape(t["content"]) for t in config["added_tokens"]]
        self.covers = re.compile(rf"(?!.*(?:{'|'.join(specials) or '(?!)'}))[{PLAIN}]*", re.DOTALL).fullmatch
        self.uncovered = "|".join([f"[^{PLAIN}]", *specials])      # found in all other stretches

    def cut(self, stretch: str) -> list[str]:
        """Words of a stretch for which ``covers`` is true."""
        return [stretch.lower()] if stretch.isalpha() else self.pattern.findall(stretch.lower())


def show_bytes(text: str) -> str:
    """A text as byte-level vocabularies write it."""
    return codecs.charmap_decode(text.encode(), "strict", SYMBOLS)[0]


class WordEncoder:
    """Ids of words that are cut and normalised already; the tokenizers library merges each new one."""

    def __init__(self, tokenizer: Tokenizer, limit: int):
        self.merge = tokenizer.model.tokenize
        self.kind = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known = RecentCache(limit)

    def _encode_new(self, words: list[str]) -> Iterable[bytes]:
        ids, ends = [], [0]
        for word in words:
            ids += [t.id for t in self.merge(show_bytes(word))]
            ends.append(len(ids) * self.kind.itemsize)
        raw = np.array(ids, self.kind).tobytes()
        return (raw[x:y] for x, y in zip(ends, ends[1:]))

    def encode(self, words: list[str]) -> list[bytes]:
        return self.known.look_up(words, self._encode_new)

    def encode_together(self, words: list[str], lists: list[str], mark: str) -> pa.Array:
        """Ids of each word, then of each list of words; the lists stand one after the other, each with ``mark`` at its end."""
        found = pa.array([*words, *lists, mark], pa.string()).dictionary_encode()
        distinct, places = found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy()
        ids = self.encode(distinct)
        ids[places[-1]] = b""
        laid = pa.array(ids, pa.large_binary()).take(found.indices)
        ends = np.flatnonzero(places[len(words):-1] == places[-1]) + len(words) + 1
        offsets = np.frombuffer(laid.buffers()[1], np.int64)[np.concatenate([np.arange(len(words) + 1), ends])]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), laid.buffers()[2]])


def distinct_stretches(texts: pa.Array) -> tuple[pa.Array, int, np.ndarray, np.ndarray]:
    """What stands between spaces, each once: those of letters alone, whose number comes second, and then the others.

    Third comes the place of every stretch of the texts among them, and last where each text begins and ends there.
    """
    split = pc.split_pattern(texts, " ")
    flat = split.flatten().dictionary_encode()
    mixed = pc.invert(pc.utf8_is_alpha(flat.dictionary)).to_numpy(zero_copy_only=False)
    order = np.argsort(mixed, kind="stable")
    moved = np.empty(len(order), np.int64)
    moved[order] = np.arange(len(order))
    return flat.dictionary.take(pa.array(order)), len(order) - int(mixed.sum()), moved[flat.indices.to_numpy()], split.offsets.to_numpy()


def lay_out(ids: pa.Array, places: np.ndarray, offsets: np.ndarray, kind: np.dtype) -> list[np.ndarray]:
    """Lay the ids at ``places`` end to end; one array for the places between each two ``offsets``."""
    laid = ids.take(pa.array(places))
    ends = (np.frombuffer(laid.buffers()[1], np.int64)[offsets] // kind.itemsize).tolist()
    flat = np.frombuffer(laid.buffers()[2] or b"", kind)
    return [flat[x:y] for x, y in zip(ends, ends[1:])]


class StretchEncoder:
    """Encodes texts with a tokenizer file that merges word by word, so that no token or rule reaches over a space."""

    def __init__(self, spec: str, limit: int = 400_000):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = WordEncoder(self.tokenizer, limit)
        self.kind = self.words.kind
        self.others = RecentCache(limit)        # stretches that only the library can cut
        self.plain = PlainWords(spec)

    def _encode_others(self, stretches: list[str]) -> Iterable[bytes]:
        """Encode stretches, many in one call, and cut the ids where each begins."""
        for first in range(0, len(stretches), TOGETHER):
            part = stretches[first:first + TOGETHER]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            raw, size = np.array(found.ids, self.kind).tobytes(), self.kind.itemsize
            starts = np.cumsum([0, *(len(s) + 1 for s in part)])
            ends = (np.searchsorted([o[0] for o in found.offsets], starts) * size).tolist()
            yield from (raw[x:y] for x, y in zip(ends, ends[1:]))

    def encode_batch(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every whole text, without added special tokens; what occurs often is cut and looked up once."""
        found, alone, places, offsets = distinct_stretches(pc.fill_null(texts, ""))
        others = np.flatnonzero(pc.match_substring_regex(found, self.plain.uncovered).to_numpy(zero_copy_only=False)).tolist()
        stretches = found.to_numpy(zero_copy_only=False).tolist()
        done = self.others.look_up([stretches[k] for k in others], self._encode_others)
        for k in others:
            stretches[k] = ""
        moved = np.arange(len(stretches))
        moved[others] = len(stretches) + np.arange(len(others))
        lists = self.plain.pattern.findall("".join([f"{s} {MARK} " for s in stretches[alone:]]).lower())
        ids = self.words.encode_together([s.lower() for s in stretches[:alone]], lists, MARK)
        return lay_out(pa.concat_arrays([ids, pa.array(done, pa.large_binary())]), moved[places], offsets, self.kind)
