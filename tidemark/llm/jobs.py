"""Corpus jobs over the tables of a data folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm import (bpe, contamination, curve_packing, licences, minhash, phrases, sharding, token_alignment, token_files, toxicity, url_rules,
                          vectors, web_archive)
from tidemark.sources.tables import read_table

TOXIC_SCORE = 0.7
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of all ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return model.score(docs.select("doc_id", "text")).select(
        "doc_id", held_out, "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of nearly equal bytes, each close together in language, source and size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return sharding.kd_shards(sized, ["lang", "source", "n_chars"], shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return vectors.link_vectors(read_table(spark, data_dir, "embeddings"), min_cosine=0.98)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token sequences and return each one's place and checksum, read from the files."""
    files = token_files.write_token_files(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.document_positions(files)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and describe every record as read back from the archive."""
    folder = web_archive.write_archive(read_table(spark, data_dir, "pages"))
    headers = F.col("headers")
    refers_to = F.regexp_extract(web_archive.header_field(headers, "WARC-Refers-To"), r"(-?\d+)", 1).cast("long")
    return web_archive.read_records(spark, folder).select(
        "page_id", F.length("payload").cast("long").alias("payload_bytes"), web_archive.base32_sha1(F.col("payload")).alias("payload_digest"),
        web_archive.header_field(headers, "WARC-Type").alias("record_type"), refers_to.alias("refers_to"))


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    name = _tokenizer("word_bpe_49k.json")
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), name)
    return bpe.decode_ids(encoded, name).select(
        "doc_id", F.floor(F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the alignment score of the copy."""
    return contamination.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity of 0.85 or more."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, min_percent=85)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 ids, similar ones together; one row per piece with its checksum."""
    pieces = curve_packing.pack_documents(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents"))


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers stand for each other in every document."""
    folder = token_alignment.aligned_folder(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    return token_alignment.score_links(spark, folder).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
