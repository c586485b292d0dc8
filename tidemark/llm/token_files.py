"""Token ids in Arrow files of equal-length sequences, made for zero-copy random access.

Documents are laid end to end in ascending id order and cut into sequences of
one length.  Each file is an Arrow IPC file whose record batches hold three
columns of fixed-size lists: ``ids``, ``used`` (false for padding, which only
ends a file) and ``last`` (true on the last token of a document).  Fixed sizes
mean sequence ``i`` lies at a computable place in the memory-mapped file.  A
second small file names the documents, in order.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from tidemark.llm.bpe import small_parts
from tidemark.llm.stretches import MARK, WordEncoder, distinct_stretches, lay_out
from tidemark.session import SharedFs, cut_lineage, run_dir, ship_library

LENGTH = 2048            # tokens of a sequence
BATCH = 256              # sequences of a record batch
TEXTS = 2000             # texts encoded together, at most
TEXT_BYTES = 8 << 20     # their size, unless a single text is larger
PIECE_CACHE = 400_000    # encoded pieces kept by one worker, twice over

# how byte-level vocabularies cut a text before merging
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_RARE_SPACE = re.compile(r"[\x1c-\x1f\x85]")
_OPEN_SPACE = r" (?:[\s\v\pZ]|$)"       # spaces that share a piece with white space around them


class PieceEncoder:
    """Encodes texts with the tokenizers library, each distinct piece only once.

    A space before a character that is not white space always starts a piece, so
    texts are cut at spaces first and what stands between them is looked up whole.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = "|".join([_OPEN_SPACE, MARK, _RARE_SPACE.pattern, *map(re.escape, self.special)])
        self.words = WordEncoder(self.tokenizer, PIECE_CACHE)
        self.kind = self.words.kind

    def _encode_whole(self, text: str) -> np.ndarray:
        """Ids of a text that cannot be cut at every space."""
        if any(s in text for s in self.special) or _RARE_SPACE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind)
        return np.frombuffer(b"".join(self.words.encode(PIECES.findall(text))), self.kind)

    def encode_batch(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every whole text, without added special tokens."""
        texts = pc.fill_null(texts, "")
        uncut = pc.match_substring_regex(texts, self.uncut)
        found, alone, places, offsets = distinct_stretches(pc.if_else(uncut, "", texts))
        chunks = found.to_numpy(zero_copy_only=False).tolist()
        heads, head_places = np.unique(places[offsets[:-1]], return_inverse=True)      # no space stands before the first chunk
        places[offsets[:-1]] = len(chunks) + head_places
        mark = " " + MARK
        pieces = PIECES.findall("".join([f" {c}{mark}" for c in chunks[alone:]]))
        pieces += [p for k in heads for p in (*PIECES.findall(chunks[k]), mark)]
        found = lay_out(self.words.encode_together([" " + c for c in chunks[:alone]], pieces, mark), places, offsets, self.kind)
        for k in np.flatnonzero(uncut.to_numpy(zero_copy_only=False)):
            found[k] = self._encode_whole(texts[k].as_py())
        return found


@lru_cache(maxsize=2)
def _encoder(spec: str) -> PieceEncoder:
    return PieceEncoder(spec)


def _schema(kind: np.dtype, length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("used", pa.list_(pa.bool_(), length)),
                      ("last", pa.list_(pa.bool_(), length))])


class SequenceWriter:
    """Appends documents to one token file."""

    def __init__(self, sink, kind: np.dtype, length: int):
        self.kind, self.length, self.schema = kind, length, _schema(kind, length)
        self.out = pa.ipc.new_file(sink, self.schema)
        self.ids: list[np.ndarray] = []
        self.last: list[np.ndarray] = []
        self.waiting = 0

    def add(self, ids: np.ndarray) -> None:
        last = np.zeros(len(ids), bool)
        last[-1:] = True
        self.ids.append(ids)
        self.last.append(last)
        self.waiting += len(ids)
        if self.waiting >= BATCH * self.length:
            self._write(self.waiting // self.length * self.length)

    def _write(self, count: int) -> None:
        ids, last = np.concatenate(self.ids), np.concatenate(self.last)
        self.ids, self.last, self.waiting = [ids[count:]], [last[count:]], len(ids) - count
        pad = -min(count, len(ids)) % self.length
        used = np.arange(min(count, len(ids)) + pad) < count
        arrays = [np.concatenate([x[:count], np.zeros(pad, x.dtype)]) for x in (ids, last)]
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (arrays[0], used, arrays[1])]
        for start in range(0, len(lists[0]), BATCH):
            self.out.write_batch(pa.RecordBatch.from_arrays([x[start:start + BATCH] for x in lists], schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            self._write(self.waiting)
            self.waiting = 0
        self.out.close()


def _open(uri: str):
    fs, path = pafs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{os.path.abspath(uri)}")
    return fs, path


def _map(uri: str):
    """A file for reading; a local one is mapped into memory instead of copied."""
    fs, path = _open(uri)
    return pa.memory_map(path) if isinstance(fs, pafs.LocalFileSystem) else fs.open_input_file(path)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = LENGTH, folder: str | None = None) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    Returns the manifest: one row per file, ``part`` (files in order), ``uri``
    and ``docs_uri``.  A null or empty text is written as ``end_id`` alone;
    repeated rows are each written; a null doc_id sorts first.  A task that runs
    again writes new files, and the manifest names only those of the attempt
    that counted, so lost executors leave no wrong rows.
    """
    spark = docs.sparkSession
    ship_library(spark)
    folder = folder or run_dir(spark, "tokens")
    SharedFs(spark).mkdirs(folder)
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())

    def write(batches):
        tool, writer, part = _encoder(spec.value), None, TaskContext.get().partitionId()
        uri = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}"
        fs, path = _open(uri)
        names: list[int | None] = []
        for batch in batches:
            if writer is None and batch.num_rows:
                writer = SequenceWriter(fs.open_output_stream(f"{path}.arrow"), tool.kind, length)
                sink = writer
            names += batch.column(0).to_pylist()
            for start, count in small_parts(batch.column(1), TEXTS, TEXT_BYTES):
                for ids in tool.encode_batch(batch.column(1).slice(start, count)):
                    writer.add(np.append(ids, tool.kind.type(end_id)))
        if writer:
            sink.close()
            with fs.open_output_stream(f"{path}.docs.arrow") as out, pa.ipc.new_file(out, pa.schema([("doc_id", pa.int64())])) as f:
                f.write_batch(pa.RecordBatch.from_arrays([pa.array(names, pa.int64())], ["doc_id"]))
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([f"{uri}.arrow"]), pa.array([f"{uri}.docs.arrow"])],
                                             ["part", "uri", "docs_uri"])

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = slim.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return cut_lineage(ordered.mapInArrow(write, "part int, uri string, docs_uri string"))


def read_documents(uri: str, docs_uri: str):
    """(doc_id, ids) of every document of a file, in order."""
    with _map(docs_uri) as f:
        names = iter(pa.ipc.open_file(f).read_all().column(0).to_pylist())
    with _map(uri) as f:
        held: list[np.ndarray] = []
        file = pa.ipc.open_file(f)
        for k in range(file.num_record_batches):
            ids, used, last = (c.flatten().to_numpy(zero_copy_only=False) for c in file.get_batch(k).columns)
            ids, last = ids[used], last[used]
            start = 0
            for end in np.flatnonzero(last) + 1:
                yield next(names), np.concatenate([*held, ids[start:end]])
                held, start = [], end
            held.append(ids[start:].copy())


def read_sequence(uri: str, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of sequence ``i`` of a file, without reading the others."""
    file = pa.ipc.open_file(_map(uri))
    batch, row = 0, i
    while row >= file.get_batch(batch).num_rows:
        row -= file.get_batch(batch).num_rows
        batch += 1
    got = file.get_batch(batch)
    return got.column(0)[row].values.to_numpy(), got.column(1)[row].values.to_numpy(zero_copy_only=False)


def document_positions(manifest: DataFrame) -> DataFrame:
    """Read the files back: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``, ``ids_crc32``."""
    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                at, rows = 0, []
                for name, ids in read_documents(row["uri"], row["docs_uri"]):
                    rows.append((row["part"], name, at, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    at += len(ids)
                cols = list(zip(*rows))
                yield pa.RecordBatch.from_arrays([pa.array(cols[0], pa.int32()), *(pa.array(c, pa.int64()) for c in cols[1:])],
                                                 ["part", "doc_id", "at", "n_tokens", "ids_crc32"])

    files = max(1, manifest.count())
    found = cut_lineage(manifest.repartition(files, "part").mapInArrow(read, "part int, doc_id long, at long, n_tokens long, ids_crc32 long"))
    sums = found.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))       # one row per file
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    return found.join(sums.select("part", before.alias("before")), "part").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
