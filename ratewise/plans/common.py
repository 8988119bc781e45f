"""Shared settings of the job entry points."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

# The clock the jobs stamp where a record carries no time of its own:
# 2026-04-01T00:00:00Z, after every crawl and archive time in the data.
# Fixed, so that a job gives the same rows on every run.
JOB_NOW = 1775001600

# Where a dated archive lives on the cluster's file system.
ARCHIVE_ROOT = "/reviews/archive"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``ratewise`` importable on executors (once per Spark application).

    The pandas UDFs and ``mapInPandas`` functions live in this package, so
    Python workers must import it; the package is zipped and added with
    ``addPyFile``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = os.path.join(tempfile.mkdtemp(prefix="ratewise-pkg-"), "ratewise.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(out)
    _SHIPPED.add(app)


def job_session(spark: SparkSession) -> SparkSession:
    """Dates and index names are UTC: pin the session time zone, ship the package."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)
    return spark


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of a data folder (``<dir>/<name>.parquet``)."""
    job_session(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def named_sql(path: str) -> dict[str, str]:
    """Statements of a ``.sql`` file, keyed by their ``-- name:`` line."""
    out: dict[str, str] = {}
    with open(path, encoding="utf-8") as fh:
        for chunk in fh.read().split("-- name:")[1:]:
            name, _, body = chunk.partition("\n")
            out[name.strip()] = body.strip().rstrip(";")
    return out
