"""Phrases whose words stand together more often than their parts do apart.

1. Texts become blocks of 64-bit word keys, written once; every later pass reads those.
2. Runs of one to four words are counted by hashed keys, level by level.  Only runs
   whose two shorter parts are frequent are looked at.  A shared key can make a count
   too high, never too low, so no frequent phrase is lost.
3. The runs left are the candidates.  They go into double-array tries of a bounded
   size.  Each is broadcast, and numpy walks it from all text positions at once, one
   symbol after the other, and counts the phrases it accepts.
4. Scores, containment and ranks are joins and windows over the counted phrases.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from tidemark.llm.words import run_keys
from tidemark.session import cut_lineage, run_dir, ship_library

LONGEST = 4                # words of a phrase
BLOCK = 1 << 13            # words written as one row, or more where a piece is longer
CHUNK = 1 << 19            # words counted together
FLAG_BITS = 27             # a bit vector of frequent keys has at most 2 ** 27 bits
TRIE_PHRASES = 1 << 20     # phrases of one trie
WORDS_A_PHRASE = 32        # words that a task reads, at least, for each phrase it counts
WORD_CACHE = 100_000       # word keys kept by one task
BATCH_BYTES = 8 << 20      # word keys handed to a worker at once
ROW_GROUP = 128            # blocks stored together; Spark decodes thousands of rows at once, but never beyond a row group
DIGITS = (16, 8, 0)        # a word is three symbols of eight bits

_TO_BREAK = bytes(ord(".") if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))


class _WordKeys(dict):
    """Keys of one language's words; ``new`` lists those not written out yet."""

    def __init__(self, lang: str):
        super().__init__({b".": 0})
        self.seed, self.new = xxhash.xxh3_64_intdigest(lang), []

    def __missing__(self, word: bytes) -> int:
        key = self[word] = xxhash.xxh3_64_intdigest(word, self.seed) or 1
        self.new.append(word)
        return key


def word_blocks(docs: DataFrame) -> DataFrame:
    """All texts as blocks of word keys: ``lang``, ``words`` (their number), ``keys`` and ``lexicon``.

    ``keys`` holds 64-bit integers, 0 between pieces.  ``lexicon`` holds the words
    met for the first time, with spaces between.
    """
    def run(batches):
        cache: dict[str, _WordKeys] = {}
        held: dict[str, list[np.ndarray]] = {}
        waiting = 0

        def flush():
            for lang, parts in held.items():
                keys, known = np.concatenate(parts), cache[lang]
                lexicon, known.new = b" ".join(known.new), []
                ends = np.flatnonzero(keys == 0) + 1          # rows end between pieces; the last piece ends the keys
                cuts = np.unique(ends[np.searchsorted(ends, np.arange(BLOCK, len(keys), BLOCK))])
                parts = np.split(keys, cuts[cuts < len(keys)])
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang] * len(parts), "words": [int(np.count_nonzero(p)) for p in parts], "keys": [p.tobytes() for p in parts],
                    "lexicon": [lexicon] + [b""] * (len(parts) - 1)}, schema=schema)
            held.clear()
            pa.default_memory_pool().release_unused()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                known = cache.get(lang)
                if known is None:
                    known = cache[lang] = _WordKeys(lang)
                marked = (text.as_py() or "").encode().lower().translate(_TO_BREAK).replace(b".", b" . ").split()
                marked.append(b".")
                held.setdefault(lang, []).append(np.fromiter(map(known.__getitem__, marked), np.uint64, len(marked)))
                waiting += len(marked)
                if waiting >= CHUNK:
                    yield from flush()
                    waiting = 0
                    if sum(map(len, cache.values())) > WORD_CACHE:
                        cache.clear()
        yield from flush()

    schema = pa.schema([("lang", pa.string()), ("words", pa.int64()), ("keys", pa.binary()), ("lexicon", pa.binary())])
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "lang string, words long, keys binary, lexicon binary")


def stored_blocks(docs: DataFrame) -> DataFrame:
    """The word blocks of all texts, written once in small row groups."""
    folder = run_dir(docs.sparkSession, "phrases")
    word_blocks(docs).write.option("parquet.block.row.count.limit", ROW_GROUP).parquet(folder)
    return docs.sparkSession.read.parquet(folder)


@contextmanager
def _small_batches(spark):
    """Spark hands workers small batches meanwhile; by default one would take 64 MB of both processes."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _chunks(batches, column: int = 0):
    """Word keys of many blocks at a time; every block ends with a break."""
    held, size = [], 0
    for batch in batches:
        for cell in batch.column(column):
            held.append(np.frombuffer(cell.as_buffer(), np.uint64))
            size += len(held[-1])
            if size >= CHUNK:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)
    pa.default_memory_pool().release_unused()      # a worker serves later stages too


def flagged(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set."""
    at = keys >> np.uint64(64 - int(len(bits) * 64).bit_length() + 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _runs(words: np.ndarray, n: int, shorter_bits: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and keys of the ``n``-word runs within pieces whose shorter runs are flagged."""
    inside = words != 0
    for _ in range(n - 1):
        inside = inside[:-1] & inside[1:]
    if n > 1:
        shorter = flagged(shorter_bits, run_keys(words, n - 1))
        inside &= shorter[:-1] & shorter[1:]
    starts = np.flatnonzero(inside)
    return starts, run_keys(words, n)[starts]


def _flags(keys: DataFrame) -> np.ndarray:
    """Bit vector of a table of keys: 64 bits a key or more, up to a fixed size."""
    power = min(FLAG_BITS, max(12, (keys.count() * 64).bit_length()))
    at = F.shiftrightunsigned("key", 64 - power)
    parts = keys.select(F.shiftright(at, 6).alias("at"), at.alias("bit")).withColumn("bit", F.expr("shiftleft(1L, cast(bit & 63 as int))"))
    found = parts.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (power - 6), np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def _long_tasks(blocks: DataFrame, phrases: int) -> DataFrame:
    """Blocks in so few partitions that the phrases each of them reports stay few beside its words."""
    words = blocks.agg(F.sum("words")).first()[0] or 0
    return blocks.coalesce(max(1, words // (WORDS_A_PHRASE * max(phrases, 1))))


def candidate_phrases(blocks: DataFrame, min_count: int) -> tuple[DataFrame, np.ndarray]:
    """Every run of one to four words that may occur ``min_count`` times, and the bit vector of such words.

    Columns: ``phrase`` (a number), ``lang``, ``words`` (their keys).
    """
    context = blocks.sparkSession.sparkContext
    bits, frequent = [context.broadcast(None)], []          # of runs of n words, at place n
    for n in range(1, LONGEST + 1):
        def count(batches, n=n, shorter=bits[-1]):
            for words in _chunks(batches):
                keys, counts = np.unique(_runs(words, n, shorter.value)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

        sums = blocks.select("keys").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        frequent.append(cut_lineage(sums.where(F.col("n") >= min_count).select("key")))
        bits.append(context.broadcast(_flags(frequent[-1])))

    def observe(batches):
        told = np.zeros(1 << 20, np.uint64)       # keys told lately, each at one place; the others are told again
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                for words in _chunks([batch.filter(pa.compute.equal(batch.column(0), lang))], 1):
                    for n in range(1, LONGEST + 1):
                        starts, keys = _runs(words, n, bits[n - 1].value)
                        hit = flagged(bits[n].value, keys)
                        keys, first = np.unique(keys[hit], return_index=True)
                        place = keys >> np.uint64(44)
                        new = told[place] != keys
                        keys, first = keys[new], first[new]
                        told[place[new]] = keys
                        rows = words[starts[hit][first][:, None] + np.arange(n)].view(np.int64)
                        lists = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, n, dtype=np.int32), rows.ravel())
                        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array([lang] * len(keys), pa.string()), lists],
                                                         ["key", "lang", "words"])

    keys = reduce(DataFrame.unionByName, frequent)
    seen = _long_tasks(blocks, min(keys.count(), TRIE_PHRASES)).select("lang", "keys").mapInArrow(observe, "key long, lang string, words array<long>").dropDuplicates()
    kept = cut_lineage(seen.join(keys, "key", "left_semi").select("lang", "words"))
    return kept.select(F.monotonically_increasing_id().alias("phrase"), "lang", "words"), bits[1].value


class PhraseTrie:
    """Double-array trie over word keys: from ``state``, symbol ``s`` leads to ``base[state] + s`` if that slot's ``check`` is ``state``."""

    def __init__(self, phrases: list[np.ndarray]):
        lengths = np.array([len(p) for p in phrases])
        flat = np.concatenate(phrases) if phrases else np.empty(0, np.uint64)
        self.alphabet = np.unique(flat)
        codes = np.searchsorted(self.alphabet, flat) + 1
        symbols = ((codes[:, None] >> np.array(DIGITS)) & 255).ravel()
        starts = (np.cumsum(lengths) - lengths) * len(DIGITS)
        ends = lengths * len(DIGITS)
        # nodes level by level: each distinct (parent, symbol) is one edge
        node, edges, nodes = np.zeros(len(phrases), np.int64), [], 1
        for depth in range(ends.max(initial=0)):
            alive = np.flatnonzero(ends > depth)
            found, place = np.unique(node[alive] * 256 + symbols[starts[alive] + depth], return_inverse=True)
            node[alive] = place + nodes
            edges.append(found)
            nodes += len(found)
        edge = np.concatenate([[0], *edges]).astype(np.int64)
        slots = self._place(edge // 256, edge % 256, nodes)
        self.accepts = np.full(len(self.base), -1, np.int32)
        self.accepts[slots[node]] = np.arange(len(phrases))
        self.count = len(phrases)

    def _place(self, parent: np.ndarray, symbol: np.ndarray, nodes: int) -> np.ndarray:
        """Give every node a slot, nodes with most children first; returns the slots."""
        size = 2 * nodes + 1024
        free = np.ones(size, bool)
        free[0] = False
        first, children = np.searchsorted(parent[1:], np.arange(nodes)) + 1, np.bincount(parent[1:], minlength=nodes)
        slots, offset, top = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64), 1
        draw = np.random.default_rng(0)
        for k in np.argsort(-children, kind="stable")[:np.count_nonzero(children > 1)].tolist():
            mine = symbol[first[k]:first[k] + children[k]]
            tried = draw.integers(1, top + 1, 32)
            fits = free[tried[:, None] + mine].all(1)
            at = int(tried[fits.argmax()]) if fits.any() else top
            top = max(top, at + 256)
            if top + 256 > len(free):
                free = np.concatenate([free, np.ones(len(free), bool)])
            free[at + mine] = False
            offset[k] = at
            slots[first[k]:first[k] + children[k]] = at + mine
        single = np.flatnonzero(children == 1)
        left = np.flatnonzero(free)
        if len(left) < len(single):
            left = np.concatenate([left, len(free) + np.arange(len(single) - len(left))])
        slots[first[single]] = left[:len(single)]
        offset[single] = left[:len(single)] - symbol[first[single]]
        length = int(max(slots.max(), offset.max())) + 257
        self.base, self.check = np.zeros(length, np.int32), np.full(length, -1, np.int32)
        self.base[slots] = offset
        self.check[slots[1:]] = slots[parent[1:]]
        return slots

    def counts(self, words: np.ndarray) -> np.ndarray:
        """Occurrences of each phrase in a text of word keys, overlaps included."""
        place = np.minimum(np.searchsorted(self.alphabet, words), len(self.alphabet) - 1)
        codes = np.append(np.where(self.alphabet[place] == words, place + 1, 0), np.zeros(LONGEST, np.int64))
        at = np.flatnonzero(codes)
        state, total = np.zeros(len(at), np.int64), np.zeros(self.count, np.int64)
        for depth in range(LONGEST):
            code = codes[at + depth]
            for digit in DIGITS:
                to = self.base[state] + ((code >> digit) & 255)
                # a negative place wraps to the end of the array, whose slots are never taken
                there = self.check[to] == state
                state, at, code = to[there].astype(np.int64), at[there], code[there]
            hit = self.accepts[state]
            total += np.bincount(hit[hit >= 0], minlength=self.count)
        return total


def count_phrases(blocks: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add ``n``, the exact number of occurrences, to candidate phrases; those never met are left out."""
    spark = blocks.sparkSession
    total = phrases.count()
    tries = max(1, -(-total // TRIE_PHRASES))
    texts = _long_tasks(blocks, min(total, TRIE_PHRASES)).select("keys")
    sums = []
    for k in range(tries):
        part = phrases.where(F.pmod("phrase", F.lit(tries)) == k).select("phrase", "words").toArrow().combine_chunks()
        if not part.num_rows:
            continue
        lists = part["words"].combine_chunks()
        keys, ends = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
        shared = spark.sparkContext.broadcast((PhraseTrie(np.split(keys[ends[0]:ends[-1]], ends[1:-1] - ends[0])), part["phrase"].to_numpy()))

        def count(batches, shared=shared):
            trie, names = shared.value
            total = np.zeros(trie.count, np.int64)
            for words in _chunks(batches):
                total += trie.counts(words)
            met = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(names[met]), pa.array(total[met])], ["phrase", "n"])

        sums.append(texts.mapInArrow(count, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n")))
    if not sums:
        return phrases.withColumn("n", F.lit(0).cast("long"))
    return phrases.join(reduce(DataFrame.unionByName, sums), "phrase")


def _lexicon(blocks: DataFrame, bits: np.ndarray) -> DataFrame:
    """Text of every word whose bit is set: ``key``, ``word``."""
    shared = blocks.sparkSession.sparkContext.broadcast(bits)

    def run(batches):
        for batch in batches:
            for lang, cell in zip(batch.column(0).to_pylist(), batch.column(1)):
                words, known = cell.as_py().split(), _WordKeys(lang)
                keys = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                hits = np.flatnonzero(flagged(shared.value, run_keys(keys, 1)))
                yield pa.RecordBatch.from_arrays([pa.array(keys[hits].view(np.int64)), pa.array([words[k].decode() for k in hits], pa.string())],
                                                 ["key", "word"])

    return blocks.where(F.length("lexicon") > 0).select("lang", "lexicon").mapInArrow(run, "key long, word string").dropDuplicates(["key"])


def _exact(column) -> F.Column:
    return F.col(column).cast("decimal(20,0)")


def _weakest_cut(found: DataFrame) -> DataFrame:
    """Phrases of two words or more with ``best``: score, words before the cut, and counts of both parts, at the lowest-scoring cut."""
    cut = found.where(F.size("words") > 1).select("phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    parts = cut.select("phrase", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"),
                       F.slice("words", F.col("k") + 1, F.size("words")).alias("right"))
    sizes = found.select("words", "a")
    both = parts.join(sizes.toDF("left", "l"), "left").join(sizes.toDF("right", "r"), "right")
    scored = both.withColumn("exact_a", _exact("a")).withColumn("exact_parts", _exact("l") + _exact("r")).withColumn(
        "score", F.expr("(cast(2000000 as decimal(7,0)) * exact_a) div exact_parts"))
    return scored.groupBy("phrase").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))


def _covered(found: DataFrame, percent: int) -> DataFrame:
    """``words`` of phrases that lie inside a longer one which has at least ``percent`` of their count."""
    longer = found.where(F.size("words") > 2).select("words", "a", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("n"))
    inner = longer.select("a", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - F.col("n") + 1),
                                                     lambda k: F.slice("words", k, F.col("n")))).alias("words"))
    most = inner.groupBy("words").agg(F.max("a").alias("longer"))
    return most.join(found.select("words", "a"), "words").where(_exact("longer") * 100 >= _exact("a") * percent).select("words")


def mine_phrases(docs: DataFrame, min_count: int = 30, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words of every language.

    Words are lower-cased (A-Z) and cut at spaces and tabs; phrases do not reach
    over ``. , ; : ! ?`` or line ends.  A phrase that occurs ``a`` times and whose
    parts before and after a cut occur ``l`` and ``r`` times scores 2,000,000 a /
    (l + r), rounded down, at its lowest-scoring cut.  Phrases inside a longer one
    that has ``covered_percent`` of their count are dropped.

    Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language), ``score``.  A null text is empty; a null language is ``und``;
    repeated rows count each time; an empty table gives no rows.  Every frequent
    phrase is counted: more of them take more tries, one after the other.
    """
    spark = docs.sparkSession
    ship_library(spark)
    blocks = stored_blocks(docs)
    with _small_batches(spark):
        candidates, bits = candidate_phrases(blocks, min_count)
        counted = count_phrases(blocks, candidates).where(F.col("n") >= min_count)
        found = cut_lineage(counted.select("phrase", "lang", "words", F.col("n").alias("a")))
    kept = found.join(_weakest_cut(found), "phrase").join(_covered(found, covered_percent), "words", "left_anti")
    spelled = kept.select("phrase", F.posexplode("words").alias("at", "key")).join(_lexicon(blocks, bits), "key").groupBy("phrase").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("text"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "text")
    ranked = kept.join(spelled, "phrase").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = blocks.groupBy("lang").agg(F.sum("words").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "best.l", "best.r", "n", "best.score")
