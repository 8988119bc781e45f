"""The live rating trend: copies, late reviews and restarts. All messages are made up."""

import datetime
import os

from pyspark.sql import functions as F

from ratewise.operators import messages
from ratewise.schemas import MESSAGE_SCHEMA
from ratewise.sources import storage
from ratewise.streaming import trend

HOUR_0 = 1772323200


def _send(spark, topic, first, *reviews):
    """Append messages of (rating, category, crawl time) to a topic."""
    now = datetime.datetime(2026, 3, 1)
    values = ["[this_is_sep]".join(("t", str(stars), "text", category, "BX", "None", str(at))) for stars, category, at in reviews]
    rows = [(None, bytearray(v.encode()), "review_raw", 0, first + i, now) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(topic)


def test_copies_count_once_and_late_reviews_in_their_hour(spark):
    work = storage.work_dir(spark, "trend-test")
    run = lambda: {tuple(r) for r in trend.trend_stream(spark, f"{work}/topic", f"{work}/trend", 0).collect()}
    one, day_later = (5.0, "toys", HOUR_0 + 10), (2.0, "toys", HOUR_0 + 24 * 3600)
    _send(spark, f"{work}/topic", 0, one, one, day_later, ("bad", "toys", HOUR_0))
    first = {("toys", HOUR_0, 1, 5.0, 5.0), ("toys", HOUR_0 + 24 * 3600, 1, 2.0, 2.0)}
    assert run() == first
    assert run() == first
    _send(spark, f"{work}/topic", 4, one, (1.0, "toys", HOUR_0 + 3600), (3.0, "toys", HOUR_0 + 3599))
    assert run() == {
        ("toys", HOUR_0, 2, 4.0, 4.0), ("toys", HOUR_0 + 3600, 1, 1.0, 3.0), ("toys", HOUR_0 + 24 * 3600, 1, 2.0, 1.5)
    }


def test_a_replayed_batch_counts_nothing_twice(spark):
    """The last batch's commit is taken out of the test's own checkpoint, as if the run had stopped before it."""
    work = storage.work_dir(spark, "trend-replay")
    run = lambda: {tuple(r) for r in trend.trend_stream(spark, f"{work}/topic", f"{work}/trend", 0).collect()}
    _send(spark, f"{work}/topic", 0, (5.0, "toys", HOUR_0))
    run()
    _send(spark, f"{work}/topic", 1, (1.0, "toys", HOUR_0))
    both = run()
    commits = f"{work}/trend/checkpoint/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    assert run() == both == {("toys", HOUR_0, 2, 3.0, 3.0)}


def test_stream_equals_one_pass_over_the_topic(spark, data_root):
    topic = f"{data_root}/odd/review_log.parquet"
    log = spark.read.parquet(topic)
    once = messages.decode_review_messages(log, 7, keep=("value",)).dropDuplicates(["value"])
    expected = once.groupBy("category", F.floor(F.col("crawled_timestamp") / 3600).alias("hour")).agg(F.count("*").alias("n"), F.avg("rating").alias("avg"))
    found = trend.trend_stream(spark, topic, storage.work_dir(spark, "trend-odd"), 7).collect()
    assert {(r.category, r.hour_start // 3600, r.n_reviews, round(r.avg_rating, 9)) for r in found} == {
        (r.category, r.hour, r.n, round(r.avg, 9)) for r in expected.collect()
    }
