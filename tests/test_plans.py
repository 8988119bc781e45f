"""Jobs over the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from ratewise.plans import crawl, messages


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_harvest_reviews_are_valid(spark, odd):
    got = crawl.harvest_reviews(spark, odd)
    bad = got.filter(
        F.col("title").isNull() | F.col("rating").isNull() | (F.coalesce(F.length("content"), F.lit(0)) == 0)
    )
    assert bad.count() == 0


def test_reject_counts_cover_every_block(spark, odd):
    checked = crawl.filter_valid_reviews(spark, odd)
    counts = crawl.review_block_reject_counts(spark, odd)
    assert counts.agg(F.sum("n_blocks")).first()[0] == checked.count()


def test_quarantine_counts_cover_every_message(spark, odd):
    checked = messages.quarantine_bad_messages(spark, odd)
    counts = messages.quarantine_reason_counts(spark, odd)
    assert counts.agg(F.sum("n_messages")).first()[0] == checked.count()
