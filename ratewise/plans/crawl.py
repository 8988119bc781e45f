"""Crawl-service jobs over stored fetches: frontiers, page choice, extraction, harvest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import crawl, messages
from ratewise.plans.common import JOB_NOW, named_sql, table
from ratewise.schemas import REVIEW_TOPIC
from ratewise.sources import storage, topics


def read_crawl_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category file, one row per line, nothing trimmed or dropped."""
    return crawl.read_crawl_categories(table(spark, data_dir, "crawl_categories"))


def listing_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing URLs the crawl walks: every category line, pages 2-200."""
    return crawl.listing_frontier(read_crawl_categories(spark, data_dir))


def first_usable_listing_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing page, the first attempt (of at most 101) showing result blocks."""
    pages = crawl.listing_pages(table(spark, data_dir, "listing_fetches"), with_blocks=False)
    return pages.select("crawl_id", "category", "page", "fetch_id", "attempt", "n_attempts", "usable")


def first_usable_review_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review page, the first attempt (of at most 11) showing review blocks."""
    parsed = crawl.parse_review_fetches(table(spark, data_dir, "review_fetches"), with_blocks=False)
    pages = crawl.first_usable_fetch(parsed, ["crawl_id", "asin", "page"], crawl.REVIEW_MAX_ATTEMPTS)
    return pages.select("crawl_id", "asin", "page", "fetch_id", "attempt", "n_attempts", "usable")


def _review_pages(spark: SparkSession, data_dir: str, with_blocks: bool = True) -> DataFrame:
    fetches = table(spark, data_dir, "review_fetches")
    return crawl.review_pages(fetches, last_page=crawl.REVIEW_LAST_PAGE, with_blocks=with_blocks)


def cut_off_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review pages kept by the walk: page 1 up to the first empty or missing page."""
    return crawl.cut_off_pagination(_review_pages(spark, data_dir, with_blocks=False))


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.extract_products(crawl.listing_pages(table(spark, data_dir, "listing_fetches")))


def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of the chosen listing attempts, with their price text."""
    return _products(spark, data_dir)


def listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product appearances with the listing price parsed as a float."""
    return crawl.listing_prices(_products(spark, data_dir))


def review_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review URLs of every listed product, pages 1-100."""
    return crawl.review_frontier(_products(spark, data_dir))


def resume_crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing and review pages that the stored crawls still have to fetch."""
    return crawl.remaining_frontier(
        read_crawl_categories(spark, data_dir),
        table(spark, data_dir, "listing_fetches"),
        table(spark, data_dir, "review_fetches"),
    )


def _blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.extract_review_blocks(_review_pages(spark, data_dir))


def extract_review_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review blocks of kept pages with candidate title, rating and body texts."""
    return _blocks(spark, data_dir).select(
        "crawl_id", "asin", "page", "pos", "title_a", "title_span", "rating_i", "rating_cmps", "body_spans"
    )


def resolve_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each block's title: the link form, else the span form."""
    return crawl.resolve_titles(_blocks(spark, data_dir)).select("crawl_id", "asin", "page", "pos", "title")


def parse_star_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each block's star rating text and its parsed value."""
    return crawl.parse_star_ratings(_blocks(spark, data_dir)).select(
        "crawl_id", "asin", "page", "pos", "rating_text", "rating"
    )


def select_review_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each block's body: the first body span without a class."""
    return crawl.select_review_bodies(_blocks(spark, data_dir)).select("crawl_id", "asin", "page", "pos", "content")


def filter_valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every block with its resolved fields and the reason it is dropped, if any."""
    return crawl.filter_valid_reviews(_blocks(spark, data_dir)).select(
        "crawl_id", "asin", "page", "pos", "title", "rating", "content", "reject_reason"
    )


def review_block_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks kept and dropped per crawl and reason."""
    return crawl.review_block_reject_counts(crawl.filter_valid_reviews(_blocks(spark, data_dir)))


def attach_product_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept reviews paired with each listing appearance of their product."""
    joined = crawl.attach_product_context(
        crawl.kept_reviews(table(spark, data_dir, "review_fetches")), _products(spark, data_dir)
    )
    return joined.select("crawl_id", "category", "page", "pos", "asin", "price_text", "review_page", "review_pos")


def harvest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reviews with their listing's category and price, as the crawler sends them."""
    return crawl.harvest_reviews(table(spark, data_dir, "listing_fetches"), table(spark, data_dir, "review_fetches"))


def listing_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl and category: usable and empty listing pages, attempts, products."""
    return crawl.listing_page_outcomes(table(spark, data_dir, "listing_fetches"))


def review_walk_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl and product: how far the review walk went and why it stopped."""
    return crawl.review_walk_outcomes(_review_pages(spark, data_dir))


def harvested_messages(spark: SparkSession, data_dir: str, now: int) -> DataFrame:
    """Review messages of the stored fetches; only listing pages on the walk of the category file count."""
    frontier = crawl.listing_frontier(crawl.read_crawl_categories(table(spark, data_dir, "crawl_categories")))
    listings = crawl.frontier_fetches(table(spark, data_dir, "listing_fetches"), frontier)
    harvested = crawl.harvest_reviews(listings, table(spark, data_dir, "review_fetches"))
    return messages.encode_review_messages(harvested, now)


def harvest_to_review_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl service end to end: seeds and stored fetches to the review topic.

    Each harvested review and listing appearance becomes one message appended to a
    fresh review topic; the result is the topic read back.
    """
    encoded = harvested_messages(spark, data_dir, JOB_NOW)
    topic_dir = storage.work_dir(spark, "review-topic")
    topics.append_messages(spark, encoded, topic_dir, REVIEW_TOPIC)
    return topics.read_topic(spark, topic_dir).select("key", "value", "topic")


def write_review_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored messages' values to an empty review topic and read it back."""
    values = table(spark, data_dir, "review_log").select(F.lit(None).cast("binary").alias("key"), "value")
    topic_dir = storage.work_dir(spark, "review-topic")
    topics.append_messages(spark, values, topic_dir, REVIEW_TOPIC)
    return topics.read_topic(spark, topic_dir).select("key", "value", "topic", "partition", "offset")


# Reference SQL of the crawl jobs that need no page parsing.
CRAWL_SQL = named_sql(os.path.join(os.path.dirname(os.path.abspath(__file__)), "crawl.sql"))
