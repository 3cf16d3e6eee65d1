"""Session settings and the shared workspace for job outputs.

Streaming sinks, checkpoints and published copies need a folder every
executor can reach. It comes from the session's ``spark.checkpoint.dir`` (or
the checkpoint directory set on the SparkContext). Only a local-mode session
without one gets a fresh temporary folder, since on a cluster a machine-local
folder would not be shared.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folders this process created under the workspace; only these may be purged.
_CREATED: set[str] = set()


def use_utc(spark: SparkSession) -> None:
    """Read and render zone-less times as UTC, the zone the stored times use."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def workspace(spark: SparkSession) -> str:
    """Root folder for job outputs: the cluster's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="ledgerflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the workspace for one run of a job."""
    path = f"{workspace(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _CREATED.add(path)
    return path


def created(path: str) -> str:
    """Note that this process is about to make ``path``, which has a unique name, and may delete it later."""
    _CREATED.add(path)
    return path


def created_here(path: str) -> bool:
    """Whether ``path`` lies in a folder this process made with ``new_folder``."""
    path = path.rstrip("/")
    return any(path == root or path.startswith(root + "/") for root in _CREATED)


def empty_frame(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """An empty DataFrame of ``schema``, planned in the JVM alone."""
    struct = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def uri_path(spark: SparkSession, path: str) -> str:
    """``path`` from the root of its file system, without scheme and host."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete_created(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` recursively, only if this process created it."""
    if not created_here(path):
        raise PermissionError(f"refusing to delete {path}: not created by this job")
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, True))
