"""Training sequences packed from documents that lie close together on a space-filling curve.

Every document becomes a vector: the distinct token ids, each hashed to a sign per
dimension, averaged.  Its place on a Hilbert curve through that space is one integer.
Documents are range-sorted by it and laid end to end, so a sequence holds texts that
share words, and only the last tokens of a partition are cut into shorter sequences.
Long documents have nearly the same place; they travel in parts of a bounded size.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.bpe import small_parts
from tidemark.llm.stretches import StretchEncoder
from tidemark.llm.words import mix
from tidemark.session import run_dir, ship_library

DIMENSIONS, BITS = 4, 15      # a key of 60 bits
TEXTS = 2000                  # encoded together, at most
TEXT_BYTES = 8 << 20          # their size, unless a single text is larger
PARTS = 200                   # parts of documents laid out together
PART = 4096                   # ids of a document that travel as one row
PLACED = "doc_id long, place long, start long, doc_tokens long, ids binary"
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each cell (a row of coordinates below ``2 ** bits``) on the Hilbert curve (Skilling's transform)."""
    axes = cells.astype(np.int64).T.copy()
    for high in (1 << k for k in range(bits - 1, 0, -1)):
        for axis in axes:
            inside = (axis & high) != 0
            swap = np.where(inside, 0, (axes[0] ^ axis) & (high - 1))
            axes[0] ^= np.where(inside, high - 1, swap)
            if axis is not axes[0]:
                axis ^= swap
    return _interleave(_gray(axes, bits), bits)


def _gray(axes: np.ndarray, bits: int) -> np.ndarray:
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turn = np.zeros_like(axes[0])
    for high in (1 << k for k in range(bits - 1, 0, -1)):
        turn ^= np.where(axes[-1] & high, high - 1, 0)
    return axes ^ turn


def _interleave(axes: np.ndarray, bits: int) -> np.ndarray:
    key = np.zeros_like(axes[0])
    for k in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | axis >> k & 1
    return key


def hashed_signs(ids: int, dimensions: int = DIMENSIONS) -> np.ndarray:
    """A fixed sign for every token id and dimension."""
    hashes = mix(mix(np.arange(1, ids + 1, dtype=np.uint64)))
    return np.stack([(hashes >> np.uint64(k) & np.uint64(1)).astype(np.float32) * 2 - 1 for k in range(dimensions)], axis=1)


def _distinct(ids: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Each id once, in no order; ``seen`` has room for every id of the vocabulary, whatever it holds."""
    places = np.arange(len(ids))
    seen[ids] = places
    return ids[seen[ids] == places]


def curve_cells(texts: list[np.ndarray], signs: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Cell of each text's mean sign vector; texts without ids lie in the middle."""
    seen = np.empty(len(signs), np.int64)
    means = np.array([signs[_distinct(ids, seen)].mean(axis=0) if len(ids) else np.zeros(signs.shape[1]) for ids in texts])
    return np.minimum((means + 1) / 2 * (1 << bits), (1 << bits) - 1).astype(np.int64)


@lru_cache(maxsize=2)
def _tools(spec: str) -> tuple[StretchEncoder, np.ndarray]:
    encoder = StretchEncoder(spec)
    return encoder, hashed_signs(encoder.tokenizer.get_vocab_size())


def place_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Token ids of every document, in parts, with its place on the curve.

    Columns: ``doc_id``, ``place``, ``start`` (ids of the document before the part),
    ``doc_tokens`` and ``ids`` (binary, little-endian uint32), ``end_id`` coming last.
    """
    ship_library(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        encoder, signs = _tools(spec.value)
        for batch in batches:
            for start, count in small_parts(batch.column(1), TEXTS, TEXT_BYTES):
                part = batch.slice(start, count)
                texts = encoder.encode_batch(part.column(1))
                places = hilbert_keys(curve_cells(texts, signs), BITS)
                rows = [(name, place, first, len(ids) + 1, np.append(ids[first:first + PART], [end_id] * (first + PART > len(ids))).astype("<u4").tobytes())
                        for name, place, ids in zip(part.column(0).to_pylist(), places.tolist(), texts) for first in range(0, len(ids) + 1, PART)]
                yield _batch(rows, PLACED)

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return slim.mapInArrow(run, PLACED)


class SequencePacker:
    """Lays documents end to end in sequences of ``length`` ids; ``first`` is the id of the first sequence."""

    def __init__(self, length: int, first: int):
        self.length, self.sequence = length, first
        self.open: list[tuple] = []        # (document, start, ids, size of the document) waiting for their sequence
        self.filled = 0

    def add(self, document, start: int, total: int, ids: np.ndarray):
        """Take the ids of a document from ``start``; yields the pieces of every sequence that they fill."""
        while len(ids):
            piece, ids = ids[:self.length - self.filled], ids[self.length - self.filled:]
            self.open.append((document, start, piece, total))
            self.filled += len(piece)
            start += len(piece)
            if self.filled == self.length:
                yield from self._close(self.length)

    def _close(self, size: int):
        """Write the first ``size`` of the waiting ids as one sequence."""
        offset, rest = 0, []
        for document, start, ids, total in self.open:
            now = ids[:size - offset]
            if len(now):
                yield document, start, len(now), now.tobytes(), total, self.sequence, offset
            if len(now) < len(ids):
                rest.append((document, start + len(now), ids[len(now):], total))
            offset += len(now)
        self.open, self.filled, self.sequence = rest, self.filled - size, self.sequence + 1

    def finish(self):
        """Cut the ids left into sequences whose sizes are powers of two, which need no padding."""
        while self.filled:
            yield from self._close(1 << (self.filled.bit_length() - 1))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048) -> DataFrame:
    """Pack all whole texts into sequences of ``length`` ids, neighbours on the curve together.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before
    it), ``length``, ``ids`` (binary, little-endian uint32), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.  A null or empty text is
    ``end_id`` alone; repeated rows and rows without doc_id are packed each; an
    empty table gives no rows.  No sequence needs padding: the last ids of a
    partition go into shorter sequences whose sizes are powers of two.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "packing")
    place_documents(docs, tokenizer_file, end_id).write.option("compression", "zstd").parquet(folder)

    def run(batches):
        packer = SequencePacker(length, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for start in range(0, batch.num_rows, PARTS):
                part = batch.slice(start, PARTS)
                documents = zip(*(part.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens")), part.column("ids"))
                yield _batch([row for name, first, total, ids in documents
                              for row in packer.add(name, first, total, np.frombuffer(ids.as_buffer(), "<u4"))], PIECES)
        yield _batch(list(packer.finish()), PIECES)

    order = "place", "doc_id", "start"
    return spark.read.parquet(folder).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, PIECES)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows of whole numbers and binary values as an Arrow batch."""
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if kind == "binary" else pa.int64()) for (_, kind), c in zip(fields, columns)],
                                      [name for name, _ in fields])
