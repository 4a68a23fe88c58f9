"""Reading the crawl's input tables and the session settings jobs rely on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "crawl_runs",
    "requests",
    "navigation_events",
    "captures",
    "watch_captures",
    "image_fetches",
    "artifact_files",
    "wire_records",
    "domain_suffixes",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet input table ``{folder}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's own state and output under the shared checkpoint folder.

    On a cluster the folder named in ``spark.checkpoint.dir`` is required; only a local-mode
    session without one falls back to a new temporary folder on this machine.
    """
    import tempfile
    import uuid

    base = checkpoint_dir(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming jobs")
        return tempfile.mkdtemp(prefix=f"{purpose}-")
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several readers: a checkpoint in the shared checkpoint folder
    (which also cuts lineage), or, in a session without one, a cached copy."""
    folder = checkpoint_dir(df.sparkSession)
    if folder is not None:
        df.sparkSession.sparkContext.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    cached = df.cache()
    cached.count()
    return cached


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (on any Hadoop file system)."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly below ``path``."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    entries = p.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(p)
    return [f.getPath().toString() for f in entries if f.isDirectory()]


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the versions in ``path``, begun ones included."""
    if not path_exists(spark, path):
        return []
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    names = [f.getPath().getName() for f in p.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(p)]
    return sorted(int(n.removeprefix("version=")) for n in names if n.startswith("version="))


def next_version(spark: SparkSession, path: str) -> str:
    """The folder for the next version of the table at ``path``; earlier versions stay."""
    return f"{path}/version={max(_versions(spark, path), default=0) + 1}"


def read_newest(spark: SparkSession, path: str) -> DataFrame:
    """The newest version that was written to its end."""
    folders = (f"{path}/version={n}" for n in reversed(_versions(spark, path)))
    return spark.read.parquet(next(f for f in folders if path_exists(spark, f"{f}/_SUCCESS")))
