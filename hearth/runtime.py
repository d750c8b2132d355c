"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    Falls back to the SparkContext checkpoint folder. Raises when neither is
    set, since a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at ``spark.checkpoint.dir`` so ``checkpoint()`` works."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/hearth/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh folder of ``job`` and read back: like a checkpoint, but compressed and read by column."""
    target = job_dir(df.sparkSession, job)
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)


@contextmanager
def compact_methods(spark: SparkSession) -> Iterator[None]:
    """For writes of many computed columns: Spark then generates methods of at most 8,000 bytes.

    The JVM never compiles longer ones, so every row would go through its interpreter.
    """
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "8000")
    try:
        yield
    finally:
        spark.conf.set(limit, before)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_children(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the entries directly under ``path`` that start with ``prefix``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith(prefix)]


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` finished (its job wrote ``_SUCCESS``)."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows.

    Meant for dimension tables (boundaries, lookup sheets): the count is one
    cheap job over the small side. Larger tables are returned unhinted so the
    join shuffles both sides instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
