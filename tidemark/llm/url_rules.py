"""URL allow and block rules looked up in a memory-mapped, sorted digest array.

A rule is a host and a path start.  The rule file holds the 64-bit xxHash of
every rule in ascending order, followed by each rule's full text and verdict.
Spark copies the file to every executor, where tasks map it into memory, probe
it with a vectorised binary search and compare the stored text, so a digest
collision never decides.
"""

from __future__ import annotations

import json
import os
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

from tidemark.session import SharedFs, shared_dir, ship_library

MAX_RULES = 5_000_000    # every executor holds the whole file


def _digest(host: str, path: str) -> int:
    return xxhash.xxh64_intdigest(f"{host}\n{path}".encode("utf-8", "replace"))


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.split("#", 1)[0].split("?", 1)[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def rule_file(rules: list[tuple[str, str, str]]) -> bytes:
    """The file of (host, path, verdict) rules; of rules with equal host and path the last holds."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; each executor maps all of them, so at most {MAX_RULES} are taken")
    unique = {(host.lower(), path): verdict for host, path, verdict in rules}
    ordered = sorted((_digest(*key), *key, verdict) for key, verdict in unique.items())
    texts = [json.dumps(r[1:]).encode() for r in ordered]
    head = {"rules": len(ordered), "path_lengths": sorted({len(r[2]) for r in ordered}),
            "labels": max((r[1].count(".") + 1 for r in ordered), default=0)}
    head = json.dumps(head).encode()
    head += b" " * (-len(head) % 8)
    return b"".join([len(head).to_bytes(8, "little"), head, np.array([r[0] for r in ordered], "<u8").tobytes(),
                     np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype("<u8").tobytes(), *texts])


class RuleArray:
    """A mapped rule file."""

    def __init__(self, path: str):
        raw = np.memmap(path, np.uint8, "r")
        start = 8 + int(raw[:8].view("<u8")[0])
        head = json.loads(bytes(raw[8:start]))
        n = head["rules"]
        self.path_lengths, self.labels = head["path_lengths"], head["labels"]
        self.keys = raw[start:start + 8 * n].view("<u8")
        self.ends = raw[start + 8 * n:start + 16 * n + 8].view("<u8")
        self.texts = raw[start + 16 * n + 8:]

    def text(self, i: int) -> list[str]:
        return json.loads(bytes(self.texts[int(self.ends[i]):int(self.ends[i + 1])]))

    def longest(self, urls: list[tuple[str, str]]) -> list[tuple[str, str] | None]:
        """For each (host, path) the rule text and verdict of the longest fitting rule."""
        asked, owner = [], []
        for u, (host, path) in enumerate(urls):
            labels = host.split(".")
            for k in range(max(0, len(labels) - self.labels), len(labels)) if host else ():
                for n in self.path_lengths:
                    if n <= len(path):
                        asked.append((".".join(labels[k:]), path[:n]))
                        owner.append(u)
        best: list = [None] * len(urls)
        digests = np.fromiter((_digest(*a) for a in asked), np.uint64, len(asked))
        at = np.searchsorted(self.keys, digests)
        for j in np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == digests) if len(self.keys) else ():
            i = int(at[j])
            while i < len(self.keys) and self.keys[i] == digests[j]:
                host, path, verdict = self.text(i)
                if (host, path) == asked[j] and (best[owner[j]] is None or len(host + path) > len(best[owner[j]][0])):
                    best[owner[j]] = (host + path, verdict)
                i += 1
        return best


@lru_cache(maxsize=4)
def _mapped(name: str) -> RuleArray:
    return RuleArray(SparkFiles.get(name))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row, from its ``url``.

    ``rules`` are (host, path start, verdict).  A rule fits its host and all
    subdomains when the URL's path starts with the rule's; the longest fitting
    rule decides, else ``default`` with a null rule.  Null urls and texts
    without ``://`` have an empty host and path.  Columns of the input with one
    of the added names are replaced.
    """
    spark = pages.sparkSession
    ship_library(spark)
    name = f"url-rules-{uuid.uuid4().hex}.bin"
    target = os.path.join(shared_dir(spark), "tidemark", "url-rules", name)
    SharedFs(spark).write_bytes(target, rule_file(rules))
    spark.sparkContext.addFile(target)
    added = ["host", "path", "rule", "verdict"]
    keep = [c for c in pages.columns if c not in added]

    def judge(batches):
        array = _mapped(name)
        for batch in batches:
            parts = [split_url(u.as_py()) for u in batch.column("_url")]
            found = array.longest(parts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), *(pa.array(x, pa.string()) for x in (
                    [h for h, _ in parts], [p for _, p in parts], [f and f[0] for f in found],
                    [f[1] if f else default for f in found]))], ["_row", *added])

    packed = pages.select(F.struct(*keep).alias("_row"), F.col("url").cast("string").alias("_url"))
    row = packed.schema["_row"].dataType.simpleString()
    return packed.mapInArrow(judge, f"_row {row}, host string, path string, rule string, verdict string").select("_row.*", *added)
