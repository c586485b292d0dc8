"""Shards, embeddings, token files, page archives, encodings and URL rules on small built rows."""

import base64
import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm import bpe, sharding, stretches, token_files, url_rules, vectors, web_archive


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


ODD_TEXTS = ["", None, " \n\t ", "It's 12 o'clock <|endoftext|> now", "\u1e9etra\u0345\u00dfe \u0130I \u0391\u03a3", "\u65e5\u672c\u8a9e\u30c6\u30ad\u30b9\u30c8 \U0001f389\U0001f389",
             "a" * 3000, "a\x1cb\x85c\u3000d", "x'll we've  two  spaces", "don't <|startoftext|>"] + [" ".join("abcdefgh"[i % 8] * (i % 5 + 1) for i in range(500))]


def test_shards_split_hot_values_evenly(spark):
    rng = random.Random(2)
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", rng.choice([None, 1.0, 5.0]), rng.randint(10, 90)) for i in range(4000)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, source string, year double, size long")
    out = sharding.kd_shards(docs, ["source", "year"], shards=7).collect()
    shards = defaultdict(list)
    for r in out:
        shards[r.shard].append(r)
    total = [sum(r["size"] for r in s) for s in shards.values()]
    assert len(out) == 4005 and set(shards) == set(range(7))
    assert max(total) - min(total) < 400
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert sharding.kd_shards(docs.limit(0), ["source"], shards=3).count() == 0
    by_size = sharding.kd_shards(docs, ["source"], target_bytes=60_000).select("shard").distinct().count()
    assert by_size == -(-sum(r["size"] for r in out) // 60_000)


def test_shards_follow_values_with_a_common_beginning(spark):
    rows = [(i, "common_crawl_2019" if i % 2 else "common_crawl_2023", 10) for i in range(400)]
    out = sharding.kd_shards(spark.createDataFrame(rows, "doc_id long, source string, size long"), ["source"], shards=2).collect()
    assert len({(r.shard, r.source) for r in out}) == 2 and len(out) == 400


def test_vectors_of_every_length_link(spark):
    rows = [(i, [1.0, 2.0, float(i % 2)], 1) for i in range(6)] + [(i, [3.0, 1.0], 1) for i in (10, 11)] + [(12, [1.0], 1)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {**{i: (2, i % 2) for i in range(6)}, 10: (1, 10), 11: (1, 10), 12: (0, 12)}


def test_vectors_ask_every_list_that_holds_a_neighbour():
    """Vectors that vary in few directions often have neighbours straight across a border."""
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    x = unit(np.pad(rng.normal(size=(3000, 3)), ((0, 0), (0, 13))))
    index = vectors.Index(x, 30, 0.2)
    home, asked = index.encode(x)[0], index.probes(x)
    near = x @ x.T >= 0.98
    assert all(np.isin(home[near[i]], asked[i]).all() for i in range(len(x)))


@pytest.mark.parametrize("block", [2000, 40])
def test_vector_links_match_all_pairs(spark, block):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 24))
    x[:120] = x[0] + 0.12 * rng.normal(size=(120, 24))
    x[250:] = x[200]
    rows = [(i, [float(v) for v in x[i]], i % 2) for i in range(300)]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, [1.0, None] * 12, 1), (904, rows[0][1], None), (905, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vectors.link_vectors(table, block=block).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    assert {i: got[i].n_links for i in range(300)} == {i: int(linked[i].sum()) - 1 for i in range(300)}
    low = np.arange(300)
    for _ in range(300):
        low = np.where(linked, low[None], 999).min(1)
    assert [got[i].component_id for i in range(300)] == low.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i, *_ in odd)
    assert vectors.link_vectors(table.limit(0)).count() == 0


def test_token_files_round_trip(spark):
    name = tokenizer("byte_bpe_50k.json")
    docs = spark.createDataFrame([(3 * i % 101, t, "x") for i, t in enumerate(ODD_TEXTS * 3)], "doc_id long, text string, ids string")
    files = token_files.write_token_files(docs, name, end_id=2, length=64)
    tool, expected = Tokenizer.from_file(name), []
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id, r.text or "")):
        expected.append((r.doc_id, [*tool.encode(r.text or "", add_special_tokens=False).ids, 2]))
    parts = sorted(files.collect(), key=lambda r: r.part)
    got = [(i, ids.tolist()) for r in parts for i, ids in token_files.read_documents(r.uri, r.docs_uri)]
    assert got == expected
    places = {r.doc_id: (r.start, r.n_tokens) for r in token_files.document_positions(files).collect()}
    at = 0
    for i, ids in expected:
        assert places[i] == (at, len(ids))
        at += len(ids)
    stream = [t for i, ids in token_files.read_documents(parts[0].uri, parts[0].docs_uri) for t in ids]
    ids, used = token_files.read_sequence(parts[0].uri, 0)
    assert len(ids) == len(used) == 64 and ids[used].tolist() == stream[:64]
    assert token_files.document_positions(token_files.write_token_files(docs.limit(0), name, end_id=2)).count() == 0


@pytest.mark.parametrize("name, kind", [("byte_bpe_50k.json", token_files.PieceEncoder), ("word_bpe_49k.json", stretches.StretchEncoder)])
def test_encoders_merge_each_word_once(name, kind):
    with open(tokenizer(name), encoding="utf-8") as f:
        spec = f.read()
    encoder, library, merged = kind(spec), Tokenizer.from_str(spec), []
    merge = encoder.words.merge
    encoder.words.merge = lambda word: merged.append(word) or merge(word)
    signs = [" harbour", " harbour,", " harbour.", " harbour!", " harbour;\nharbour"]
    texts = ODD_TEXTS + ["a\n \nb", "end \u3000x ", "\x01 a\x01b \x01"] + ["".join(signs[i % 5:] * 3) for i in range(50)]
    for part in (texts, texts[::-1]):
        for text, ids in zip(part, encoder.encode_batch(pa.array(part, pa.string()))):
            assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids
    assert len(merged) == len(set(merged))


def test_trie_encoding_equals_the_library(spark):
    name = tokenizer("word_bpe_49k.json")
    tool = Tokenizer.from_file(name)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, decoded string")
    encoded = bpe.encode_texts(docs, name)
    for r in bpe.decode_ids(encoded, name).collect():
        ids = tool.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == tool.decode(ids, skip_special_tokens=False)


def test_trie_encoder_keeps_little_of_text_without_spaces(monkeypatch):
    monkeypatch.setattr(bpe, "STRETCH_CACHE", 100)
    name = tokenizer("word_bpe_49k.json")
    tool = Tokenizer.from_file(name)
    with open(name, encoding="utf-8") as f:
        encoder = bpe.TrieEncoder(f.read())
    texts = [f"{i}," * 500 for i in range(40)]     # made up for the test: one long stretch each
    texts += [" ".join("abcab"[i % 5:] * n for i in range(5)) for n in (38, 39, 40, 41, 50, 67)]     # words about as long as DEEP
    for text in texts:
        assert np.frombuffer(encoder.encode_batch([text])[0], "<u4").tolist() == tool.encode(text, add_special_tokens=False).ids
    assert sum(map(len, [*encoder.stretches.recent, *encoder.stretches.older])) < 6_000


def test_rows_converted_together_are_few_and_small(monkeypatch):
    monkeypatch.setattr(bpe, "BATCH", 3)
    monkeypatch.setattr(bpe, "BATCH_BYTES", 10)
    sizes = [2, 2, None, 2, 9, 9, 40, 0, 10, 1]
    column = pa.array([None if n is None else "x" * n for n in sizes])
    assert list(bpe.small_parts(column)) == [(0, 3), (3, 1), (4, 1), (5, 1), (6, 1), (7, 2), (9, 1)]
    assert list(bpe.small_parts(column[:0])) == []


def test_archive_gives_records_back(spark):
    pages = [(1, "http://a/", "same"), (2, "http://b/\r\nX: y", "same"), (5, None, "same"), (3, "u", None), (4, "u", ""), (6, "v", "other \u00e9"), (6, "v", "other \u00e9")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    records = web_archive.read_records(spark, web_archive.write_archive(table, min_revisit_bytes=1))
    rows = records.collect()
    assert sorted((r.page_id, r.payload.decode()) for r in rows) == sorted((i, h or "") for i, _, h in pages)
    kind = {r.page_id: web_fields(r.headers) for r in rows}
    assert {i: k["WARC-Type"] for i, k in kind.items()} == {1: "revisit", 2: "revisit", 5: "response", 3: "response", 4: "response", 6: "response"}
    assert kind[1]["WARC-Refers-To"] == "<urn:page:5>" and "X" not in kind[2]
    digest = base64.b32encode(hashlib.sha1("other \u00e9".encode()).digest()).decode()
    assert kind[6]["WARC-Payload-Digest"] == f"sha1:{digest}"
    whole = {r.page_id: bytes(r.record) for r in web_archive.record_bytes(records).collect()}
    assert whole[5].endswith(b"\r\n\r\nsame\r\n\r\n") and not whole[1].endswith(b"same\r\n\r\n")


def web_fields(headers):
    return dict(line.split(": ", 1) for line in headers.split("\r\n")[1:] if line)


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
    cases = {"http://Example.com/en/1?x#y": ("example.com", "/en/1", "example.com/en/", "block"), "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "https://a.b.example.com/en/x": ("a.b.example.com", "/en/x", "example.com/en/", "block"), "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
             "http://x.com": ("x.com", "", None, "allow"), "http://x.net/es": ("x.net", "/es", None, "allow"), "http://x.net/es/?a": ("x.net", "/es/", "net/es/", "block"),
             "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"), "a://": ("", "", None, "allow"), "a://b?c/d": ("b", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == cases
    assert {r.verdict for r in url_rules.judge_urls(pages, []).collect()} == {"allow"}


def test_colliding_digests_are_told_apart(monkeypatch, tmp_path):
    monkeypatch.setattr(url_rules, "_digest", lambda host, path: 7)
    (tmp_path / "rules").write_bytes(url_rules.rule_file([("a.com", "/", "block"), ("b.com", "/", "allow")]))
    found = url_rules.RuleArray(str(tmp_path / "rules")).longest([("b.com", "/x"), ("c.com", "/x")])
    assert found == [("b.com/", "allow"), None]
