"""Session set-up and the shared folder used to cut lineage and keep stream progress."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all event times, adaptive execution for
# runtime re-planning (partition coalescing and skew-join splitting).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark", **conf: str) -> SparkSession:
    """Create or get a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Event times are epoch based; every job formats and buckets them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def small_tasks(spark: SparkSession, size: str = "8m") -> None:
    """Let adaptive execution join shuffle partitions only up to ``size``.

    Hash tables of small rows take some sixty times their compressed size, so Spark's
    default of 64 MB can fill an executor.  A session that names a size keeps it.
    """
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if spark.conf.get(key) in ("67108864b", "64MB"):
        spark.conf.set(key, size)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stream checkpoints, written intermediate tables and sink outputs go below it,
    so an executor loss never depends on a machine-local path.  The setting is
    read from the session; it must be set by whoever runs the job.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
        # the context keeps checkpoints in a per-application folder below the setting
        path = path.rsplit("/", 1)[0] if path else path
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return path.rstrip("/")


def checkpoint_ready(spark: SparkSession) -> SparkSession:
    """Point the context's reliable checkpoints at the session's ``spark.checkpoint.dir``.

    ``DataFrame.checkpoint()`` writes there; the folder is the one the cluster
    names, never one chosen here.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return spark


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder so later passes read the same rows."""
    checkpoint_ready(df.sparkSession)
    return df.checkpoint()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


class SharedFs:
    """Folder operations on the shared folder through Hadoop's FileSystem API (any scheme)."""

    def __init__(self, spark: SparkSession):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self.jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.conf)

    def mkdirs(self, path: str) -> None:
        p, fs = self._path(path)
        fs.mkdirs(p)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def names(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return [st.getPath().getName() for st in fs.listStatus(p)]

    def write_bytes(self, path: str, data: bytes) -> None:
        p, fs = self._path(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers on every executor.

    Python-side operators (pandas functions over Arrow batches) run the
    package's own code on executors, so the package is zipped once into the
    shared folder and added with ``addPyFile``.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_tidemark_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{shared_dir(spark)}/tidemark/lib/tidemark-{uuid.uuid4().hex}.zip"
    SharedFs(spark).write_bytes(target, buf.getvalue())
    sc.addPyFile(target)
    sc._tidemark_shipped = True
