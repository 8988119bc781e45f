"""Streaming jobs: the stored topics consumed as streams with checkpoints.

Each job drains the topic into a fresh working folder under the session's
checkpoint folder and returns what its batches wrote.  A second run on the
same checkpoint would read only records added since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import times

from ratewise.operators import metrics, model, training
from ratewise.plans.common import JOB_NOW, table, table_path
from ratewise.schemas import MESSAGE_SCHEMA
from ratewise.sources import storage
from ratewise.streaming import retrain, review_stream, trend


def read_review_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review topic from the earliest offsets (no saved ones yet), record schema kept."""
    table(spark, data_dir, "review_log")
    work = storage.work_dir(spark, "review-topic")
    review_stream.copy_topic(spark, table_path(data_dir, "review_log"), f"{work}/records", f"{work}/checkpoint")
    records = review_stream.read_batches(spark, f"{work}/records", review_stream.no_messages(spark))
    return records.select(*MESSAGE_SCHEMA.fieldNames())


def read_file_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """New file events with their decoded path, from the earliest unprocessed event."""
    table(spark, data_dir, "file_events")
    work = storage.work_dir(spark, "file-event-stream")
    return review_stream.read_file_events(
        spark, table_path(data_dir, "file_events"), f"{work}/events", f"{work}/checkpoint"
    ).select("partition", "offset", "timestamp", "path")


def decode_review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the review topic decoded as a stream, with its quarantine reason."""
    table(spark, data_dir, "review_log")
    work = storage.work_dir(spark, "decode-stream")
    return review_stream.decode_stream(
        spark,
        table_path(data_dir, "review_log"),
        f"{work}/decoded",
        f"{work}/quarantine",
        f"{work}/checkpoint",
        JOB_NOW,
    )


def score_review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings predicted for reviews arriving on the topic, with a saved rating model."""
    train, _ = training.split_and_prepare(table(spark, data_dir, "archived_reviews"))
    work = storage.work_dir(spark, "score-stream")
    path = model.save_model(model.train(model.rating_recipe(), train), f"{work}/model")
    loaded = model.load_model(path)
    return review_stream.score_stream(
        spark, table_path(data_dir, "review_log"), loaded, f"{work}/scored", f"{work}/checkpoint", JOB_NOW
    )


def archive_review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive service over the review topic: records with the archive file holding each."""
    table(spark, data_dir, "review_log")
    work = storage.work_dir(spark, "archive-stream")
    return review_stream.archive_stream(
        spark, table_path(data_dir, "review_log"), work, f"{work}/checkpoint", JOB_NOW, f"{work}/archive"
    ).select(
        "partition", "offset", "title", "rating", "content", "category", "asin", "price",
        "crawled_timestamp", "file_path",
    )


def live_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly reviews and ratings per category, kept up to date from the review topic."""
    table(spark, data_dir, "review_log")
    return trend.trend_stream(spark, table_path(data_dir, "review_log"), storage.work_dir(spark, "trend"), JOB_NOW)


def retrain_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training service over the file-event topic: one cycle per event, in order."""
    work = storage.work_dir(spark, "retrain")
    reviews = table(spark, data_dir, "archived_reviews")
    return retrain.retrain_stream(
        spark, table_path(data_dir, "file_events"), reviews, work, f"{work}/checkpoint", JOB_NOW
    ).select("partition", "offset", "path", "status", "version_no", "parent_no", "n_rows", "f1")


def review_stream_to_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole system in one run: review topic to archive files, file events,
    one training cycle per event, and the daily training and prediction indices.

    The archive service consumes the review topic; the training service then
    consumes the file events that the archive service published, reading
    each announced file's records.  The result is one row per daily index
    date: files trained, documents each index received and their pooled
    weighted F1.
    """
    table(spark, data_dir, "review_log")
    work = storage.work_dir(spark, "whole-system")
    topic = table_path(data_dir, "review_log")
    review_stream.archive_stream(spark, topic, f"{work}/archive", f"{work}/archive-ckpt", JOB_NOW, f"{work}/files")
    events = f"{work}/archive/file_events"
    status = retrain.retrain_stream(spark, events, None, f"{work}/training", f"{work}/training-ckpt", JOB_NOW)
    train_docs, pred_docs = training.exported_documents(spark, f"{work}/training")
    day = F.substring_index("index_name", ".", -1).alias("batch_date")
    n_train = train_docs.groupBy(day).agg(F.count(F.lit(1)).alias("n_train_docs"))
    quality = metrics.weighted_f1(pred_docs.withColumn("batch_date", day), by=["batch_date"], label="rating")
    quality = quality.withColumnRenamed("n_rows", "n_predict_docs")
    trained = status.filter(F.col("status") == "trained")
    files = trained.groupBy(times.batch_date(F.col("path")).alias("batch_date")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_rows").alias("n_rows")
    )
    return (
        files.join(n_train, "batch_date", "left")
        .join(quality, "batch_date", "left")
        .select(
            "batch_date",
            "n_files",
            "n_rows",
            F.coalesce("n_train_docs", F.lit(0)).alias("n_train_docs"),
            F.coalesce("n_predict_docs", F.lit(0)).alias("n_predict_docs"),
            "weighted_f1",
        )
    )
