"""Archive-service jobs over the stored review topic: decoding and quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import messages
from ratewise.plans.common import JOB_NOW, named_sql, table
from ratewise.sources import storage
from ratewise.streaming import rescue


def encode_review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived reviews re-encoded as topic messages, stamped with the job clock."""
    return messages.encode_review_messages(table(spark, data_dir, "archived_reviews"), JOB_NOW)


def decode_review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the review messages that decode."""
    return messages.decode_review_messages(table(spark, data_dir, "review_log"), JOB_NOW)


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price field of each decodable-length message, parsed."""
    return messages.normalize_prices(table(spark, data_dir, "review_log"))


def fill_crawl_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl time of each decodable-length message, the job clock where absent."""
    return messages.fill_crawl_times(table(spark, data_dir, "review_log"), JOB_NOW)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its quarantine reason; rejected ones also land in a table."""
    checked = messages.quarantine_bad_messages(table(spark, data_dir, "review_log"))
    quarantine = storage.work_dir(spark, "quarantine")
    messages.rejected(checked).write.mode("overwrite").parquet(quarantine)
    return checked.select("partition", "offset", "reason")


def recover_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected message of the topic, with its review where one could be recovered.

    Recovered reviews also go to archive files, which are announced.
    """
    work = storage.work_dir(spark, "rescue")
    checked = messages.quarantine_bad_messages(table(spark, data_dir, "review_log"))
    messages.rejected(checked).write.parquet(f"{work}/quarantine/batch=0")
    found = messages.recover_messages(rescue.waiting(spark, work))
    rescue.rescue_quarantine(spark, work, f"{work}/archive", JOB_NOW)
    return found


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct values per quarantine reason."""
    return messages.quarantine_reason_counts(table(spark, data_dir, "review_log"))


# Reference SQL of the message jobs, over the stored tables as views.
MESSAGE_SQL = named_sql(os.path.join(os.path.dirname(os.path.abspath(__file__)), "messages.sql"))
