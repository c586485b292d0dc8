"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same byte,
both id lists are cut; the groups between such places link all their tokens with each
other.  What stands between two spaces is aligned once and looked up from then on, as
every token and every rule of both tokenizers ends before a space that follows text.

Over a whole corpus, the number of documents that hold a link tells which tokens
belong together.  The most frequent links are looked up in a broadcast table of a
bounded size; the others are joined.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm.stretches import TOGETHER, RecentCache, byte_symbols
from tidemark.session import run_dir, ship_library

TEXTS = 200                    # aligned together
KNOWN = 300_000                # aligned stretches kept by one worker, twice over
FREQUENT_LINKS = 1 << 20       # links in the broadcast table

_OPEN_SPACE = re.compile(r" (?<=\s )(?=\s|\Z)| \Z")     # spaces that a token may reach over
_DIFFERS = (b"", b"!", b"")                             # a stretch whose tokens do not give its bytes


def align(a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]) -> list[tuple[list[int], list[int], int]]:
    """Smallest groups of both id lists that cover the same bytes, each with the byte where it ends.

    ``a_sizes`` and ``b_sizes`` hold the bytes of each token.
    """
    a_ends = dict(zip(accumulate(a_sizes), range(1, len(a) + 1)))
    b_ends = dict(zip(accumulate(b_sizes), range(1, len(b) + 1)))
    groups, i, j = [], 0, 0
    for end in sorted(a_ends.keys() & b_ends.keys()):
        groups.append((a[i:a_ends[end]], b[j:b_ends[end]], end))
        i, j = a_ends[end], b_ends[end]
    return groups


class TextAligner:
    """Aligns texts under a byte-level tokenizer (JSON text) and a SentencePiece model that puts a space first."""

    def __init__(self, byte_spec: str, piece_model: bytes):
        self.bytewise = Tokenizer.from_str(byte_spec)
        self.bytewise.no_truncation()
        self.bytewise.no_padding()
        self.bytewise.encode_special_tokens = True      # their strings in a text are plain text
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        values = {s: k for k, s in enumerate(byte_symbols())}
        vocabulary = {i: t for t, i in self.bytewise.get_vocab().items()}
        self.a_bytes = {i: bytes(values[c] for c in t) if all(c in values for c in t) else t.encode() for i, t in vocabulary.items()}
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))]
        self.known = RecentCache(KNOWN)

    def _groups(self, text: str):
        """Groups of a space and a text; None if the tokens' bytes differ from it."""
        a = self.bytewise.encode(" " + text, add_special_tokens=False).ids
        b = self.pieces.encode(text)
        a_bytes, b_bytes = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            return None
        return align(a, b, list(map(len, a_bytes)), list(map(len, b_bytes)))

    @staticmethod
    def _packed(groups) -> tuple[bytes, bytes, bytes]:
        """Counts of tokens, groups and links; the groups as text; and the links."""
        if groups is None:
            return _DIFFERS
        links = [x << 32 | y for a, b, _ in groups for x in a for y in b]
        counts = [sum(len(a) for a, _, _ in groups), sum(len(b) for _, b, _ in groups), len(groups)]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b, _ in groups)
        return np.array(counts, "<u4").tobytes(), text.encode(), np.array(links, "<u8").tobytes()

    def _align_stretches(self, stretches: list[str]) -> Iterable[tuple[bytes, bytes, bytes]]:
        """Align new stretches, many in one call; those that begin or end with white space one by one."""
        for first in range(0, len(stretches), TOGETHER):
            part = stretches[first:first + TOGETHER]
            plain = [s for s in part if s == s.strip()]
            groups = self._groups(" ".join(plain)) if plain else []
            done = {}
            if groups is not None:
                at, end = 0, 0
                for s in plain:
                    end += len(s.encode()) + 1
                    start = at
                    while at < len(groups) and groups[at][2] <= end:
                        at += 1
                    done[s] = self._packed(groups[start:at])
            yield from (done.get(s) or self._packed(self._groups(s)) for s in part)

    def align_batch(self, texts: list[str | None]) -> list[tuple[np.ndarray, str, np.ndarray]]:
        """For each whole text: numbers of tokens of both kinds and of groups, the groups as text, and the links."""
        whole = [not t or t[0] == " " or "  " in t or _OPEN_SPACE.search(t) is not None for t in texts]
        split = [[] if w else t.split(" ") for t, w in zip(texts, whole)]
        found = self.known.look_up([s for stretches in split for s in stretches], self._align_stretches)
        out, at = [], 0
        for text, stretches in zip(texts, split):
            parts = found[at:at + len(stretches)] or ([self._packed(self._groups(text))] if text else [])
            at += len(stretches)
            groups = b";".join([p[1] for p in parts])
            if b"!" in groups:
                parts, groups = [], b""
            counts = np.frombuffer(b"".join([p[0] for p in parts]), "<u4").reshape(-1, 3).sum(axis=0, dtype=np.int64)
            out.append((counts, groups.decode(), np.frombuffer(b"".join([p[2] for p in parts]), "<u8")))
        return out


@lru_cache(maxsize=1)
def _aligner(byte_spec: str, piece_model: bytes) -> TextAligner:
    return TextAligner(byte_spec, piece_model)


def align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align every whole text under two tokenizers.

    Returns ``doc_id``, ``n_a``, ``n_b`` and ``n_groups``, ``n_links``, ``groups``
    (``a1,a2|b1;a3|b2,b3``: ids in order), and the distinct ``links`` (binary
    64-bit integers: first id times 2 ** 32 plus second id) with their ``times``
    (binary 32-bit integers).  A text that is null or empty, or whose tokens do not
    give back its bytes, has zeros and empty values.  Repeated rows and rows without
    doc_id are each aligned.
    """
    ship_library(docs.sparkSession)
    with open(byte_file, encoding="utf-8") as spec, open(piece_file, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((spec.read(), model.read()))
    kinds = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups": pa.string(),
             "links": pa.binary(), "times": pa.binary()}

    def run(batches):
        aligner = _aligner(*files.value)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                rows = []
                for counts, groups, links in aligner.align_batch(part.column(1).to_pylist()):
                    distinct, times = np.unique(links, return_counts=True)
                    rows.append((*counts.tolist(), len(links), groups, distinct.tobytes(), times.astype("<u4").tobytes()))
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds.values())]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", *kinds])

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return slim.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, times binary")


def _slices(batches):
    """Parts of Arrow batches, small enough to hold several copies of their links."""
    for batch in batches:
        for start in range(0, batch.num_rows, 5 * TEXTS):
            yield batch.slice(start, 5 * TEXTS)


def link_documents(aligned: DataFrame) -> DataFrame:
    """Number of documents that hold each link: ``link``, ``docs``, and ``best`` where no other link of its first id has more."""
    def count(batches):
        for batch in _slices(batches):
            links = np.concatenate([np.frombuffer(cell.as_buffer(), "<u8") for cell in batch.column(0)])
            links, docs = np.unique(links, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links.view(np.int64)), pa.array(docs)], ["link", "docs"])

    sums = aligned.select("links").mapInArrow(count, "link long, docs long").groupBy("link").agg(F.sum("docs").alias("docs"))
    first = F.shiftright("link", 32).alias("first")
    most = sums.groupBy(first).agg(F.max("docs").alias("most"))
    return sums.withColumn("first", first).join(most, "first").select("link", "docs", (F.col("docs") == F.col("most")).alias("best"))


def score_links(spark, aligned_folder: str) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to a written table of aligned documents.

    ``count_sum`` adds up, over all links of a document, the number of documents
    that hold the link; ``n_best`` counts its links that no other link of the same
    first id surpasses in that number.
    """
    aligned = spark.read.parquet(aligned_folder)
    link_documents(aligned).write.parquet(f"{aligned_folder}-links")
    table = spark.read.parquet(f"{aligned_folder}-links")
    # links of at least `least` documents fit the broadcast table
    sizes = table.groupBy(F.floor(F.log2("docs")).cast("int").alias("power")).count().collect()     # 64 rows at most
    least, room = (1 << 63) - 1, FREQUENT_LINKS
    for power, links in sorted(sizes, reverse=True):
        room -= links
        if room < 0:
            break
        least = 1 << power
    frequent = table.where(F.col("docs") >= least).toArrow().sort_by("link")
    shared = spark.sparkContext.broadcast([frequent[c].to_numpy() for c in ("link", "docs", "best")])
    kept = [c for c in aligned.columns if c not in ("links", "times")]

    def look_up(batches):
        known, docs, best = shared.value
        for batch in _slices(batches):
            links = [np.frombuffer(cell.as_buffer(), "<i8") for cell in batch.column("links")]
            ends = np.cumsum([0, *map(len, links)])
            links = np.concatenate(links)
            times = np.concatenate([np.frombuffer(cell.as_buffer(), "<u4") for cell in batch.column("times")]).astype(np.int64)
            place = np.searchsorted(known[:-1], links)
            met = known[place] == links if len(known) else np.zeros(len(links), bool)
            sums = []
            for worth in (best, docs):
                running = np.cumsum(np.append(0, np.where(met, times * worth[place], 0) if len(known) else np.zeros(len(links), np.int64)))
                sums.append(pa.array(running[ends[1:]] - running[ends[:-1]]))
            left = np.cumsum(np.append(0, ~met))[ends].astype(np.int32)
            others = pa.ListArray.from_arrays(left, pa.StructArray.from_arrays([pa.array(links[~met]), pa.array(times[~met])], ["link", "times"]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *sums, others], [*kept, "n_best", "count_sum", "others"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    looked_up = aligned.mapInArrow(look_up, f"{schema}, n_best long, count_sum long, others array<struct<link:long,times:long>>")
    looked_up.write.parquet(f"{aligned_folder}-scores")
    scores = spark.read.parquet(f"{aligned_folder}-scores").withColumn("row", F.monotonically_increasing_id())
    others = scores.select("row", F.inline("others")).join(table.where(F.col("docs") < least), "link")
    added = others.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                                      F.sum(F.col("times") * F.col("docs")).alias("more_docs"))
    return scores.join(added, "row", "left").select(
        *kept, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_docs", F.lit(0))).alias("count_sum"))


def aligned_folder(docs: DataFrame, byte_file: str, piece_file: str) -> str:
    """Write the alignment of all documents, with a digest in place of the groups' text; returns the folder."""
    folder = run_dir(docs.sparkSession, "alignment")
    aligned = align_documents(docs, byte_file, piece_file)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned.select(*[c for c in aligned.columns if c != "groups"], digest).write.option("compression", "zstd").parquet(folder)
    return folder
