"""Batch and stream scans of the Parquet event tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import ensure_utc, table_path
from tidemark.sources.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` from ``data_dir`` with its declared schema.

    Event times are epoch values handled in UTC, so the session time zone is set
    to UTC (dates, hours and formatted times then mean UTC).

    Column selection and filters applied later reach the Parquet scan
    (``ReadSchema`` / ``PushedFilters``).
    """
    ensure_utc(spark)
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files with its declared schema.

    A file stream watches a folder: a table stored as one file is read from its
    folder with a file-name filter; a table stored as a folder is read whole.
    """
    from tidemark.session import SharedFs

    ensure_utc(spark)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    fs = SharedFs(spark)
    p, hfs = fs._path(path)
    if hfs.exists(p) and hfs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)
