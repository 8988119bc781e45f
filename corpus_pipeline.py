"""From raw documents to a training mix.

Each stage takes the session, the documents its predecessor kept, and the
folder of stored tables, and returns documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import decontaminate, language_id, line_dedup, mixing, near_dedup
from ratewise.llm.jobs import stored_table
from ratewise.plans.common import job_session
from ratewise.sources.storage import checkpoint_root, work_dir


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without a letter."""
    _prepare(spark)
    return language_id.keep_known_languages(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out the lines that ten or more documents share."""
    _prepare(spark)
    kept = line_dedup.drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in kept.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    _prepare(spark)
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, stored_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and drop documents until each source has its share."""
    _prepare(spark)
    return mixing.mix_documents(docs)


STAGES = [
    ("language identification", identify_languages),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def _prepare(spark: SparkSession) -> None:
    """Stages run on executors that may not have the package yet, and write checkpoints."""
    job_session(spark)
    checkpoint_root(spark)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written to the shared work folder."""
    docs = stored_table(spark, data_dir, "documents")
    folder = work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
