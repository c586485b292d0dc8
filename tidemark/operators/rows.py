"""Row-level operators: projection, filtering, tokenizing, tagging and record encodings."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.functions.text import split_keep_inner_empties


def project(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Select, rename or compute fields; strings are SQL expressions (``'id'``, ``'ts * 1000 AS ms'``, ``'*'``)."""
    return df.select(*[F.expr(c) if isinstance(c, str) else c for c in cols])


def filter_rows(df: DataFrame, condition: str | Column) -> DataFrame:
    """Keep rows matching a SQL predicate or a Column; the predicate reaches the scan when it can."""
    return df.where(F.expr(condition) if isinstance(condition, str) else condition)


def tokenize(df: DataFrame, col: str, sep: str = " ", drop_empty: bool = False, out: str = "token") -> DataFrame:
    """One row per token of ``col`` split at ``sep``; trailing empty tokens are removed, others kept unless ``drop_empty``."""
    tokens = split_keep_inner_empties(F.col(col), sep)
    if drop_empty:
        tokens = F.filter(tokens, lambda t: t != "")
    return df.select("*", F.explode(tokens).alias(out))


def to_string_map(cols: Sequence[str]) -> Column:
    """A row's fields as a string-to-string map (field name to text), as document stores take them."""
    return F.create_map(*[x for c in cols for x in (F.lit(c), F.col(c).cast("string"))])


def to_changelog(df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """An updating result as change rows: each new value per key retracts the previous one.

    Rows are successive values per key in ``order``.  A key's first value gives
    one ``is_add = true`` row; each later value gives ``is_add = false`` with
    the previous value and ``is_add = true`` with the new one.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = F.lag(F.struct(*[F.col(c) for c in value_cols])).over(w)
    staged = df.withColumn("_prev", prev)
    adds = staged.select(*keys, *order, F.lit(True).alias("is_add"), *value_cols)
    retracts = staged.where(F.col("_prev").isNotNull()).select(
        *keys, *order, F.lit(False).alias("is_add"), *[F.col(f"_prev.{c}").alias(c) for c in value_cols]
    )
    return adds.unionByName(retracts)
