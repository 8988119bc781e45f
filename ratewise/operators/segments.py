"""Cutting the review stream into archive segments, and announcing files.

A segment is the archive's unit of training: consecutive accepted messages of
one topic partition, closed once its data passes ``max_bytes``.  The byte
position of each message is a prefix sum over the partition in offset order,
computed in two levels so no task holds a whole partition: sums per block of
offsets first (a small table), then running sums inside each block.  A
message joins segment ``floor(bytes_before / max_bytes)``, which keeps every
closed segment within ``max_bytes`` plus or minus one message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.functions import times
from ratewise.operators import messages
from ratewise.schemas import AVRO_FORMAT, FILE_EVENT_TOPIC, REVIEW_AVRO_SCHEMA
from ratewise.sources import archive, storage, topics

# An archive file closes once its data passes 10 MiB.
MAX_SEGMENT_BYTES = 10 * 1024 * 1024
# Offsets per block of the two-level prefix sum.
OFFSET_BLOCK = 1 << 16


def byte_positions(rows: DataFrame, size_col: str = "_size", block: int = OFFSET_BLOCK) -> DataFrame:
    """``rows`` with ``bytes_before``: bytes of earlier rows of its partition.

    Rows need ``partition``, ``offset`` and ``size_col``.
    """
    blocked = rows.withColumn("_block", F.floor(F.col("offset") / F.lit(block)))
    sums = blocked.groupBy("partition", "_block").agg(F.sum(size_col).alias("_block_bytes"))
    earlier = Window.partitionBy("partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(
        "partition", "_block", F.coalesce(F.sum("_block_bytes").over(earlier), F.lit(0)).alias("_base")
    )
    inside = Window.partitionBy("partition", "_block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = blocked.withColumn("_local", F.coalesce(F.sum(size_col).over(inside), F.lit(0)))
    return local.join(bases, ["partition", "_block"]).withColumn(
        "bytes_before", F.col("_base") + F.col("_local")
    ).drop("_block", "_base", "_local")


def assign_segments(rows: DataFrame, max_bytes: int = MAX_SEGMENT_BYTES) -> DataFrame:
    """``rows`` (partition, offset, value) with a raw ``_segment`` number per partition."""
    sized = rows.withColumn("_size", F.octet_length("value").cast("bigint"))
    placed = byte_positions(sized)
    return placed.withColumn("_segment", F.floor(F.col("bytes_before") / F.lit(int(max_bytes))))


def roll_archive_segments(review_log: DataFrame, max_bytes: int = MAX_SEGMENT_BYTES) -> DataFrame:
    """One row per segment of the accepted messages, numbered from 0 per partition."""
    ok = messages.accepted(messages.quarantine_bad_messages(review_log)).select("partition", "offset", "value")
    segs = assign_segments(ok, max_bytes).groupBy("partition", "_segment").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("_size").alias("bytes"),
    )
    order = Window.partitionBy("partition").orderBy("_segment")
    return segs.select(
        "partition",
        (F.dense_rank().over(order) - 1).cast("int").alias("segment"),
        "first_offset",
        "last_offset",
        "n_messages",
        "bytes",
    )


def file_manifest(reviews: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Per archive file: rows, crawl-time range and the flush epoch of its name."""
    return reviews.groupBy(F.col(path_col).alias("path")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("crawled_timestamp").alias("min_crawl"),
        F.max("crawled_timestamp").alias("max_crawl"),
    ).withColumn("flushed_at", times.file_epoch(F.col("path")))


def publish_file_events(
    spark: SparkSession,
    manifest: DataFrame,
    topic_dir: str,
    manifest_dir: str,
    batch_id: int | str,
    topic: str = FILE_EVENT_TOPIC,
    kafka_options: dict | None = None,
) -> bool:
    """Publish one event per file of ``manifest``, then record the manifest rows.

    Events go first and the manifest rows last; both are keyed by
    ``batch_id`` and skipped when already complete, so replaying a batch adds
    no second event or manifest row.  A broker can't replace messages: there, a
    batch that was begun before publishes only the files that the topic doesn't
    name since.  Returns False when nothing was left to do.
    """
    events_at = f"{topic_dir.rstrip('/')}/batch={batch_id}"
    manifest_at = f"{manifest_dir.rstrip('/')}/batch={batch_id}"
    if storage.is_complete(spark, manifest_at):
        return False
    if kafka_options or not storage.is_complete(spark, events_at):
        values = manifest.select(
            F.lit(None).cast("binary").alias("key"), F.encode(F.col("path"), "UTF-8").alias("value")
        )
        if kafka_options:
            begun = f"{manifest_dir.rstrip('/')}_begun/batch={batch_id}"
            if storage.is_complete(spark, begun):
                since = {"subscribe": topic, "startingTimestamp": str(spark.read.parquet(begun).first()["begun_ms"])}
                sent = topics.read_topic(spark, topic_dir, kafka_options | since).select("value")
                values = values.join(sent, "value", "left_anti")
            else:
                clock = spark.range(1).select(F.unix_millis(F.current_timestamp()).alias("begun_ms"))
                clock.write.mode("overwrite").parquet(begun)
            topics.append_messages(spark, values, topic_dir, topic, kafka_options=kafka_options)
        else:
            topics.append_messages(spark, values, events_at, topic, base_path=topic_dir)
    manifest.write.mode("overwrite").parquet(manifest_at)
    return True


def place_by_flush_time(spark: SparkSession, reviews: DataFrame, store: str, now: int, root: str) -> DataFrame:
    """Write each archive file's rows to the dated path of its flush time.

    The date is the flush time in the file name, not the crawl time.  The
    result lists each file with its path ``<root>/<Y>/<M>/<D>/reviews.<epoch>.avro``
    in the folder ``store``, which holds the archive's file tree, and its row count.
    """
    target = archive.dated_path(root, times.file_epoch(F.col("file_path")))
    placed = reviews.withColumn("_target", target).filter(F.col("_target").isNotNull())
    archive.write_at_paths(archive.as_records(placed, now, extra=[F.concat(F.lit(store), F.col("_target")).alias("file_path")]), f"{store}/_staging")
    return reviews.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("target_path", target)
