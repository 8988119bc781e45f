"""A live hourly rating trend per category, kept from the review topic.

Messages sent again are dropped by Spark's own streaming state, which keeps one
digest per review for good: a review counts once however late a copy arrives.
(For a long-lived topic, set ``spark.sql.streaming.stateStore.providerClass``
to the RocksDB store, which keeps that state on disk.)  Each micro-batch adds
its new reviews to the last trend and stores the result as the next one, so a
batch that is replayed after a stop replaces its own trend and counts nothing
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.operators import messages
from ratewise.sources import storage, topics
from ratewise.streaming.review_stream import batch_dir, drain

HOUR = 3600
_KEY = ("category", "hour_start")
_TREND = "category string, hour_start bigint, n_reviews bigint, stars double"


def hourly(reviews: DataFrame) -> DataFrame:
    """Reviews and their summed stars per category and crawl hour."""
    start = F.col("crawled_timestamp") - F.pmod("crawled_timestamp", F.lit(HOUR))
    return reviews.groupBy("category", start.alias("hour_start")).agg(
        F.count("*").alias("n_reviews"), F.sum(F.col("rating").cast("double")).alias("stars")
    )


def with_day(trend: DataFrame) -> DataFrame:
    """The mean rating of each hour, and of the 24 hours that end with it."""
    day = Window.partitionBy("category").orderBy("hour_start").rangeBetween(-23 * HOUR, 0)
    return trend.select(
        *_KEY,
        "n_reviews",
        (F.col("stars") / F.col("n_reviews")).alias("avg_rating"),
        (F.sum("stars").over(day) / F.sum("n_reviews").over(day)).alias("avg_rating_day"),
    )


def _last_trend(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The trend that the newest batch stored, or the newest one before a batch."""
    if not storage.exists(spark, root):
        return spark.createDataFrame([], _TREND)
    stored = spark.read.schema(f"{_TREND}, batch int").parquet(root)
    if before is not None:
        stored = stored.filter(F.col("batch") < before)
    newest = stored.agg(F.max("batch")).first()[0]
    return stored.filter(F.col("batch") == newest).drop("batch")


def trend_stream(spark: SparkSession, topic_path: str, work: str, now: int, kafka_options=None) -> DataFrame:
    """Bring the trend under ``work`` up to date with the topic, and return it.

    One row per category and hour with accepted reviews: n_reviews, avg_rating
    and avg_rating_day.  A message without a crawl time counts at ``now``.
    """
    trend = f"{work}/trend"
    decoded = messages.decode_review_messages(topics.topic_stream(spark, topic_path, kafka_options), now, keep=("value",))
    once = decoded.withColumn("digest", F.sha2("value", 256)).drop("value", "title", "content").dropDuplicates(["digest"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        both = _last_trend(batch.sparkSession, trend, before=batch_id).unionByName(hourly(batch))
        total = both.groupBy(*_KEY).agg(F.sum("n_reviews").alias("n_reviews"), F.sum("stars").alias("stars"))
        total.write.mode("overwrite").parquet(batch_dir(trend, batch_id))

    drain(once, f"{work}/checkpoint", handle)
    return with_day(_last_trend(spark, trend))
