"""Where jobs keep their working data, and small file-system checks.

Jobs write state, staging tables and models under the shared folder that the
session names in ``spark.checkpoint.dir``.  Only a local session that names
none gets a fresh local folder; a cluster has to name one.
"""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new local one if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ratewise-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its _SUCCESS exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def place_parts(spark: SparkSession, staging: str) -> None:
    """Move each file written under ``staging/file_path=<target>/`` to its target.

    Each target gets exactly one part file.  A rename is atomic, so a target
    that exists was placed whole by an earlier attempt and stays.
    """
    fs, root = _fs(spark, staging)
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folders = fs.listStatusIterator(root)
    while folders.hasNext():
        folder = folders.next().getPath()
        if "=" not in folder.getName():
            continue
        target = jpath(unquote(folder.getName().partition("=")[2]))
        parts = [f.getPath() for f in fs.listStatus(folder)]
        if len(parts) != 1:
            raise RuntimeError(f"{target} has {len(parts)} parts")
        if not fs.exists(target):
            fs.mkdirs(target.getParent())
            if not fs.rename(parts[0], target):
                raise RuntimeError(f"{target} could not be placed")


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder, or a one-file glob.

    File streams watch folders; a single stored table file is turned into a
    glob that matches only that file.
    """
    if is_dir(spark, path) or not exists(spark, path):
        return path
    return path[:-1] + "[" + path[-1] + "]"
