"""Content-addressed archive of WARC records.

Payload bytes are stored once, under their SHA-256.  The exact header block of
every record is stored apart, with that digest.  ``read_records`` joins the two
and gives each original record back.  Both tables are Parquet, so Spark splits,
compresses and recovers the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.session import run_dir

_CRLF = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1: each ten hex digits are eight base32 digits."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)])
    return F.translate(F.upper(digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def header_field(headers: Column, name: str) -> Column:
    """Value of a header line, null where the record has none."""
    value = F.regexp_extract(headers, rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(headers.contains(f"{_CRLF}{name}: "), value)


def write_archive(pages: DataFrame, min_revisit_bytes: int = 0, folder: str | None = None) -> str:
    """Write one record per row of ``page_id``, ``url`` and ``html``; returns the archive's folder.

    Of rows with equal payloads of at least ``min_revisit_bytes`` the one with
    the largest page_id is a ``response``, the others ``revisit`` it; smaller
    payloads are all responses.  A null html is an empty payload.  Repeated
    page_ids are kept as records of their own.  Equal SHA-256 digests are
    checked against SHA-1 and length before bytes are shared.
    """
    folder = folder or run_dir(pages.sparkSession, "archive")
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    known = rows.select("page_id", "url", F.sha2("payload", 256).alias("digest"), F.length("payload").cast("long").alias("bytes"),
                        base32_sha1(F.col("payload")).alias("sha1"))
    first = known.groupBy("digest").agg(
        F.max("page_id").alias("holder"),
        F.assert_true((F.min("sha1") == F.max("sha1")) & (F.min("bytes") == F.max("bytes")), "different payloads share a digest").alias("ok"))

    # a revisit points at the response; CR and LF in a URL would end its header line
    revisit = (F.col("bytes") >= min_revisit_bytes) & (F.col("page_id") < F.col("holder"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_CRLF))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    block = F.concat(
        F.lit("WARC/1.1" + _CRLF), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.coalesce(line("WARC-Record-ID", page("page_id")), F.lit("")), F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        F.when(revisit, line("WARC-Refers-To", page("holder"))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")), line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.col("bytes").cast("string")), F.lit(_CRLF))
    known.join(first.where("ok is null"), "digest").select("page_id", "digest", block.alias("headers")).write.parquet(f"{folder}/headers")

    # the holder's bytes are the stored copy; both steps work on one shuffle by (row, digest), so a payload
    # that fills much of the crawl is spread over tasks
    key = lambda c: F.coalesce(F.col(c), F.lit(-2**63)).alias("key")
    rows.select(key("page_id"), F.sha2("payload", 256).alias("digest"), "payload") \
        .join(first.select(key("holder"), "digest"), ["key", "digest"]).dropDuplicates(["key", "digest"]) \
        .select("digest", "payload").write.parquet(f"{folder}/payloads")
    return folder


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: ``page_id``, ``headers`` (exact block) and ``payload``."""
    headers, payloads = spark.read.parquet(f"{folder}/headers"), spark.read.parquet(f"{folder}/payloads")
    return headers.join(payloads, "digest").select("page_id", "headers", "payload")


def record_bytes(records: DataFrame) -> DataFrame:
    """Whole WARC records, as they stand in a .warc file; a revisit carries no payload."""
    body = F.when(header_field(F.col("headers"), "WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.select("page_id", F.concat(F.encode("headers", "UTF-8"), body, F.lit(b"\r\n\r\n")).alias("record"))
