"""The operators applied to stored tables: each job takes the session and the folder that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.llm import (
    clustering,
    decontaminate,
    exact_dedup,
    html_text,
    language_id,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    personal_data,
    substring_dedup,
    url_filter,
)
from ratewise.plans.common import table
from ratewise.sources.storage import checkpoint_root

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, with the shared checkpoint folder set up."""
    checkpoint_root(spark)
    return table(spark, data_dir, name)


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop every line that ten or more documents share; report what each document keeps."""
    return line_dedup.line_report(stored_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark documents whose text, white space aside, another document has too."""
    return exact_dedup.mark_duplicates(stored_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every stored page."""
    return html_text.extract_main_text(stored_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to their sources' target weights."""
    return mixing.mix_report(stored_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from profiles of the labelled ones."""
    return language_id.language_report(stored_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(stored_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return near_dedup.near_duplicate_report(stored_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of twenty or more words that occur earlier in the corpus."""
    return substring_dedup.passage_report(stored_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that hold benchmark items, with the place and the number of edited words."""
    found = decontaminate.benchmark_matches(stored_table(spark, data_dir, "documents"), stored_table(spark, data_dir, "benchmark"))
    return found.drop("text_key")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the paragraphs that hold a licence notice, with the licence family."""
    return licenses.find_licenses(stored_table(spark, data_dir, "documents")).drop("text_key")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find e-mail and IP addresses, payment cards, phone numbers and the like in every document."""
    return personal_data.personal_data_report(stored_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all stored embeddings around 40 centroids."""
    return clustering.cluster_report(stored_table(spark, data_dir, "embeddings"))
