"""Bringing quarantined messages back whose body held the field separator.

The archive service leaves messages it can't decode under its work folder.  A
rescue reads them from both ends, writes the reviews that come out to archive
files of their own and announces these, so that they are trained on.  The
other messages stay in the quarantine.

A rescue saves its records, with the file each goes to, before anything else.
One that stops midway is finished by the next before that starts its own, and
messages of earlier rescues aren't taken again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import messages, segments
from ratewise.sources import archive, storage
from ratewise.streaming.review_stream import RECORD_KEY


def _records(spark: SparkSession, work: str) -> DataFrame | None:
    path = f"{work}/rescued"
    return spark.read.parquet(path) if storage.exists(spark, path) else None


def waiting(spark: SparkSession, work: str) -> DataFrame:
    """Quarantined messages that no rescue has brought back, one per partition and offset."""
    quarantine = spark.read.parquet(f"{work}/quarantine").dropDuplicates(RECORD_KEY)
    rescued = _records(spark, work)
    return quarantine if rescued is None else quarantine.join(rescued, RECORD_KEY, "left_anti")


def rescue_quarantine(
    spark: SparkSession, work: str, root: str, now: int, max_bytes: int = segments.MAX_SEGMENT_BYTES, kafka_options: dict | None = None
) -> int:
    """Archive and announce every recoverable message that waits in ``work``; the number of files written."""
    run = 0
    while storage.is_complete(spark, f"{work}/rescue_manifest/batch=rescue-{run}"):
        run += 1
    saved = f"{work}/rescued/run={run}"
    files = 0
    if storage.is_complete(spark, saved):
        files += _publish(spark, work, run, kafka_options)
        run, saved = run + 1, f"{work}/rescued/run={run + 1}"
    found = messages.recover_messages(waiting(spark, work), keep=(*RECORD_KEY, "value")).filter("recovered")
    if found.isEmpty():
        return files
    name = F.concat_ws("-", F.lit(f"{archive.ARCHIVE_PREFIX}-rescued-{run}"), "partition", "_segment")
    placed = segments.assign_segments(found, max_bytes).withColumn("file_path", archive.dated_path(root, F.lit(now).cast("bigint"), name))
    archive.as_records(placed, now, extra=[F.col(c) for c in (*RECORD_KEY, "file_path")]).write.mode("overwrite").parquet(saved)
    return files + _publish(spark, work, run, kafka_options)


def _publish(spark: SparkSession, work: str, run: int, kafka_options: dict | None) -> int:
    """Write the files of one rescue's saved records, then announce them."""
    records = spark.read.parquet(f"{work}/rescued/run={run}")
    archive.write_at_paths(records.drop(*RECORD_KEY), f"{work}/staging/rescue-{run}")
    manifest = segments.file_manifest(records.select("file_path", "crawled_timestamp"))
    segments.publish_file_events(
        spark, manifest, f"{work}/file_events", f"{work}/rescue_manifest", f"rescue-{run}", kafka_options=kafka_options
    )
    return manifest.count()
