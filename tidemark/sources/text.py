"""Raw text sources: lines, delimited records with a declared schema, web server log lines.

Parsers never throw on a bad line by default: each row carries ``status``
('ok' / 'rejected') so rejected lines can go to a quarantine table.  With
``quarantine=False`` a rejected line fails the job instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

ACCESS_LOG_TIME = "dd/MM/yyyy:HH:mm:ss"


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Text files as one row per line (column ``value``), batch or stream."""
    return spark.readStream.text(path) if streaming else spark.read.text(path)


def _fail_rejected(df: DataFrame, what: str) -> DataFrame:
    err = F.raise_error(F.concat(F.lit(f"rejected {what}: "), F.col("_raw").cast("string")))
    return df.withColumn("status", F.when(F.col("status") == "rejected", err.cast("string")).otherwise(F.col("status")))


def parse_access_log(df: DataFrame, line: str = "line", quarantine: bool = True) -> DataFrame:
    """Web server log lines to requests: fields 0, 1, 3, 5, 6 become ip, user_id, ts, method, url.

    Lines are split at every single space (two spaces give an empty field).  A
    line is well formed with at least 7 fields and a real ``dd/MM/yyyy:HH:mm:ss``
    time in field 3 (read as UTC; field 4, the zone, is ignored).  Other lines
    keep only their other columns, with ``status = 'rejected'``.
    """
    f = F.split(F.col(line), " ", -1)
    ts = F.try_to_timestamp(F.get(f, 3), F.lit(ACCESS_LOG_TIME))
    ok = (F.size(f) >= 7) & ts.isNotNull()
    out = df.withColumn("_f", f).withColumn("_ok", F.coalesce(ok, F.lit(False))).withColumn("_raw", F.col(line))
    out = out.select(
        *[c for c in df.columns if c != line],
        F.when(F.col("_ok"), F.get("_f", 0)).alias("ip"),
        F.when(F.col("_ok"), F.get("_f", 1)).alias("user_id"),
        F.when(F.col("_ok"), F.try_to_timestamp(F.get("_f", 3), F.lit(ACCESS_LOG_TIME))).alias("ts"),
        F.when(F.col("_ok"), F.get("_f", 5)).alias("method"),
        F.when(F.col("_ok"), F.get("_f", 6)).alias("url"),
        F.when(F.col("_ok"), "ok").otherwise("rejected").alias("status"),
        "_raw",
    )
    if not quarantine:
        out = _fail_rejected(out, "log line")
    return out.drop("_raw")


def parse_delimited(df: DataFrame, schema: T.StructType, line: str = "value", sep: str = ",",
                    keep: list[str] | None = None, quarantine: bool = True) -> DataFrame:
    """Delimited text to typed columns of ``schema``.

    A line is accepted when it has exactly as many fields as the schema and
    every non-empty field converts to its type.  An empty string field stays
    ``''`` for string columns and becomes null for other types.  ``keep`` names
    input columns carried along (a line number, an offset).  ``rejected_text``
    holds a rejected line unchanged.
    """
    parts = F.split(F.col(line), _quote(sep), -1)
    n = len(schema.fields)
    cols = []
    checks = [F.size(parts) == n]
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        if isinstance(field.dataType, T.StringType):
            val = raw
        else:
            val = F.when(raw == "", F.lit(None)).otherwise(raw.try_cast(field.dataType))
            checks.append((raw == "") | val.isNotNull())
        cols.append((field.name, val))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    ok = F.coalesce(ok, F.lit(False))
    out = df.withColumn("_ok", ok).withColumn("_raw", F.col(line))
    out = out.select(
        *(keep or []),
        *[F.when(F.col("_ok"), v).alias(name) for name, v in cols],
        F.when(F.col("_ok"), "ok").otherwise("rejected").alias("status"),
        "_raw",
    )
    if not quarantine:
        out = _fail_rejected(out, "line")
    return out.withColumn("rejected_text", F.when(F.col("status") == "rejected", F.col("_raw"))).drop("_raw")


def _quote(sep: str) -> str:
    special = set(".$|()[]{}^?*+\\")
    return "".join("\\" + ch if ch in special else ch for ch in sep)


def divert_rejected(parsed: DataFrame, quarantine_path: str | None) -> DataFrame:
    """Write rejected records, text unchanged, to ``quarantine_path`` and return the accepted ones.

    Without a path a rejected record fails the job.  The input is checkpointed
    once, so both sides see the same parse.
    """
    from tidemark.session import cut_lineage

    accepted = F.col("status") == "ok"
    if quarantine_path is None:
        accepted = F.assert_true(accepted, F.concat(F.lit("rejected record: "), F.coalesce("rejected_text", F.lit("null")))).isNull()
    else:
        parsed = cut_lineage(parsed)
        parsed.where(~accepted).write.parquet(quarantine_path)
    return parsed.where(accepted).drop("status", "rejected_text")


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | str, streaming: bool = False,
                   sep: str = ",") -> DataFrame:
    """Headerless CSV files with a declared schema (never inferred), batch or stream.

    The same table can be declared in SQL:
    ``CREATE TEMPORARY VIEW t (id STRING, ts BIGINT, temperature DOUBLE) USING csv OPTIONS (path '...')``.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schema).option("header", "false").option("sep", sep).csv(path)


def parse_csv_messages(messages: DataFrame, schema: T.StructType | str, value: str = "value",
                       keep: list[str] | None = None) -> DataFrame:
    """Topic messages holding one CSV record each, parsed with a declared schema.

    Quoted fields (``"a,""b"``) are read back; an empty field becomes null.
    ``status`` is 'rejected' when the record has another number of fields or a
    field does not convert to its type; ``rejected_text`` then holds the message.
    """
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    texts = F.from_csv(F.col(value), ", ".join(f"`{f.name}` string" for f in st.fields), {"mode": "PERMISSIVE", "escape": '"'})
    fields = F.size(F.split(F.regexp_replace(F.col(value), r'"([^"]|"")*"', "x"), ",", -1))
    out = messages.select(*(keep or []), F.col(value).alias("_text"), texts.alias("_p"), fields.alias("_n"))
    typed = {f.name: F.col(f"_p.`{f.name}`").try_cast(f.dataType) for f in st.fields}
    ok = F.col("_n") == len(st.fields)
    for name, field in typed.items():
        ok = ok & (F.col(f"_p.`{name}`").isNull() | field.isNotNull())
    ok = F.coalesce(ok, F.lit(False))
    return out.select(
        *(keep or []), *[F.when(ok, field).alias(name) for name, field in typed.items()],
        F.when(ok, "ok").otherwise("rejected").alias("status"), F.when(~ok, F.col("_text")).alias("rejected_text"),
    )


def event_table(df: DataFrame, name: str | None = None, columns: dict | None = None, time_col: str | None = None,
                delay: str | None = None, processing_time: str | None = None) -> DataFrame:
    """Expose a batch or stream to SQL: pick, rename or compute columns and add a time attribute.

    ``columns`` maps output names to SQL expressions or Columns (in order);
    ``time_col`` names the event-time column (a watermark of ``delay`` is set on
    streams); ``processing_time`` adds a column holding the clock when rows are
    processed.  With ``name`` the result is registered as a temporary view.
    """
    out = df
    if columns:
        out = df.select(*[(F.expr(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])
    if processing_time:
        out = out.withColumn(processing_time, F.current_timestamp())
    if time_col and delay and out.isStreaming:
        out = out.withWatermark(time_col, delay)
    if name:
        out.createOrReplaceTempView(name)
    return out
