"""Text expressions: splitting, code-point lengths, fingerprints and number formatting."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F

from tidemark.functions.time import col_of


def split_keep_inner_empties(c: str | Column, sep: str) -> Column:
    """Split at every literal ``sep``; empty tokens at the end are removed, inner and leading ones stay.

    Trailing separators are trimmed first, so the text is split once; a text
    of separators only gives no tokens.
    """
    q = _regex_literal(sep)
    trimmed = F.regexp_replace(col_of(c), F.lit(f"(?:{q})+\\z"), F.lit(""))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, q, -1))


def _regex_literal(sep: str) -> str:
    special = set(".$|()[]{}^?*+\\")
    return "".join("\\" + ch if ch in special else ch for ch in sep)


def java_string_hash(c: str | Column) -> Column:
    """32-bit string hash over UTF-16 code units: h = 31 * h + unit, wrapping (as a signed int)."""
    hx = F.hex(F.encode(col_of(c), "UTF-16BE"))
    units = (F.length(hx) / 4).cast("int")
    folded = F.aggregate(
        F.sequence(F.lit(0), units - 1),
        F.lit(0).cast("long"),
        lambda acc, i: F.pmod(
            acc * 31 + F.conv(F.substring(hx, i * 4 + 1, 4), 16, 10).cast("long"),
            F.lit(4294967296),
        ),
    )
    unsigned = F.when(units > 0, folded).otherwise(F.lit(0).cast("long"))
    return to_int32(unsigned)


def to_int32(value: Column) -> Column:
    """Reduce a long modulo 2^32 and read it as a signed 32-bit int (two's complement wrap)."""
    return (F.pmod(value + F.lit(2147483648), F.lit(4294967296)) - F.lit(2147483648)).cast("int")


def hash_code(c: str | Column, factor: int = 20) -> Column:
    """Parameterised fingerprint: string hash times ``factor`` plus one, wrapping at 32 bits."""
    h = java_string_hash(c).cast("long")
    return to_int32(h * F.lit(factor) + 1)


def register_hash_code(spark: SparkSession, name: str = "hash_code") -> str:
    """Register ``name(s, factor)`` as a SQL function evaluated by the engine (no Python per row)."""
    units = "hex(encode(s, 'UTF-16BE'))"
    folded = (
        f"aggregate(sequence(0, CAST(length({units}) / 4 AS INT) - 1), CAST(0 AS BIGINT), "
        f"(acc, i) -> pmod(acc * 31 + CAST(conv(substring({units}, i * 4 + 1, 4), 16, 10) AS BIGINT), 4294967296))"
    )
    unsigned = f"CASE WHEN length({units}) = 0 THEN CAST(0 AS BIGINT) ELSE {folded} END"
    signed = f"(pmod({unsigned} + 2147483648, 4294967296) - 2147483648)"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, factor INT) RETURNS INT RETURN "
        f"CAST(pmod({signed} * CAST(factor AS BIGINT) + 1 + 2147483648, 4294967296) - 2147483648 AS INT)"
    )
    return name


def double_text(c: str | Column) -> Column:
    """Shortest decimal text that reads back to the same double, with a digit after the point.

    Spark's double-to-string cast already gives the shortest round-trip digits
    (``25.8``, ``30.0``); values it renders in scientific notation are expanded.
    """
    c = col_of(c)
    s = c.cast("string")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        s.contains("E"), _expand_scientific(s)
    ).otherwise(s)


def _expand_scientific(s: Column) -> Column:
    # d.dddE[-]x -> plain decimal text; only reached for |v| >= 1e7 or < 1e-3
    mant = F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", 0)
    sign = F.regexp_extract(s, r"^(-?)", 1)
    lead = F.regexp_extract(s, r"^-?(\d)\.", 1)
    frac = F.regexp_extract(s, r"\.(\d+)E", 1)
    frac = F.when(frac == "0", F.lit("")).otherwise(frac)
    exp = F.regexp_extract(s, r"E(-?\d+)$", 1).cast("int")
    digits = F.concat(lead, frac)
    pos_int = F.when(
        F.length(digits) <= exp + 1,
        F.concat(sign, F.rpad(digits, exp + 1, "0"), F.lit(".0")),
    ).otherwise(
        F.concat(sign, F.substring(digits, 1, exp + 1), F.lit("."), F.substring(digits, exp + 2, 1000))
    )
    neg = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), F.abs(exp) - 1), digits)
    return F.when(mant == "", s).when(exp >= 0, pos_int).otherwise(neg)


SPLIT_WORDS_TABLE_FUNCTION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, sep STRING)
RETURNS TABLE (position INT, word STRING, length INT)
RETURN SELECT CAST(p + 1 AS INT), w, CAST(char_length(w) AS INT)
FROM (
  SELECT posexplode(slice(a, 1, n)) AS (p, w)
  FROM (
    SELECT a,
           CASE WHEN array_position(transform(a, t -> t != ''), true) = 0 THEN 0
                ELSE size(a) - array_position(transform(reverse(a), t -> t != ''), true) + 1 END AS n
    FROM (SELECT split(s, concat('\\Q', sep, '\\E'), -1) AS a)))
"""


def register_split_words(spark: SparkSession, name: str = "split_words") -> str:
    """Register ``name(s, sep)``: a SQL table function giving ``(position, word, length)`` rows.

    Usable in a lateral join (``FROM t, LATERAL split_words(t.id, '_')``); it runs
    inside the engine, with no Python per row.
    """
    spark.sql(SPLIT_WORDS_TABLE_FUNCTION.format(name=name))
    return name
