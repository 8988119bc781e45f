"""Bringing the daily search indices back in line with the review archive.

File events can be lost or sent twice.  A lost one leaves an archive file out
of the indices, a repeated one may leave its documents there several times.
The repair compares archive and indices as multisets: per file and document,
how often the archive has the row and how often the indices hold it.  Only
digests are shuffled for that.

* A file whose documents are missing, in whole or in part, gets its training
  cycle, which replaces its documents in both indices.
* Of other files, surplus copies are taken out.  The documents that stay are
  written next to the indices first; only then do they replace the file's old
  ones.  A repair that stops midway leaves files that the next one mends from
  the archive.

Files that are in order aren't touched, so a second repair changes nothing.
"""

from __future__ import annotations

from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.functions import times
from ratewise.operators import prepare, split, training
from ratewise.sources import archive, exports, storage

_PLACE = ("index_name", "segment")


def _digest() -> Column:
    """What tells documents apart.

    Left out are the prediction, which may change with each training, and the
    crawl time: where the archive has none, a document has that of its export.
    """
    return F.md5(F.to_json(F.struct(*[c for c in exports.TRAINING_DOC_COLUMNS if c != "crawled_timestamp"])))


def compare(reviews: DataFrame, documents: DataFrame) -> DataFrame:
    """Per index, segment and document digest: ``n_archived`` rows and ``n_stored`` documents."""
    path = F.col("file_path")
    index = F.when(F.col("part") == 0, times.train_index(path)).otherwise(times.predict_index(path))
    undated = F.when(F.col("part") == 0, F.lit(training.index_name(times.TRAIN_INDEX_PREFIX, None))).otherwise(
        F.lit(training.index_name(times.PREDICT_INDEX_PREFIX, None))
    )
    parts = split.with_part(reviews).withColumn("rating", prepare.rating_label(F.col("rating")))
    archived = parts.select(
        F.coalesce(index, undated).alias("index_name"),
        training.version_text(path).alias("segment"),
        _digest().alias("digest"),
        F.lit(1).alias("archived"),
        F.lit(0).alias("stored"),
    )
    stored = documents.select(*_PLACE, _digest().alias("digest"), F.lit(0).alias("archived"), F.lit(1).alias("stored"))
    return archived.unionAll(stored).groupBy(*_PLACE, "digest").agg(F.sum("archived").alias("n_archived"), F.sum("stored").alias("n_stored"))


def _without_surplus(documents: DataFrame, compared: DataFrame) -> DataFrame:
    """Each document as often as the archive has it; every different one stays before any second copy does."""
    counted = documents.groupBy(*documents.columns).agg(F.count("*").cast("int").alias("n"))
    copies = counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n")))).withColumn("digest", _digest())
    # Copies of one row of one archive file, which is some 10 MiB.
    order = Window.partitionBy(*_PLACE, "digest").orderBy("copy", "crawled_timestamp", "prediction")
    ranked = copies.withColumn("rank", F.row_number().over(order)).join(compared, [*_PLACE, "digest"])
    return ranked.filter(F.col("rank") <= F.col("n_archived")).select(*documents.columns)


def _stored(spark: SparkSession, sink: str) -> DataFrame:
    return exports.read_documents(spark, sink, prediction=True) if storage.exists(spark, sink) else exports.no_documents(spark)


def repair_indices(spark: SparkSession, root: str, work: str, now: int) -> DataFrame:
    """Make the indices of ``work`` hold one document per row of the archive under ``root``.

    Returns one row per archive file: n_rows, its documents in both its
    indices before and after (docs_before, docs_after), train_index and
    predict_index.  Documents of files that the archive doesn't have are removed.
    """
    sink, notes = f"{work}/indices", storage.work_dir(spark, "repair")
    reviews = archive.read_review_archive(spark, root)
    compare(reviews, _stored(spark, sink)).write.parquet(f"{notes}/compared")
    compared = spark.read.parquet(f"{notes}/compared")

    segments = compared.groupBy("segment").agg(
        F.bool_or(F.col("n_stored") < F.col("n_archived")).alias("missing"),
        F.bool_or(F.col("n_stored") > F.col("n_archived")).alias("surplus"),
        F.sum("n_archived").alias("n_rows"),
        F.sum("n_stored").alias("docs_before"),
    )
    paths = reviews.select("file_path").distinct().withColumn("segment", training.version_text(F.col("file_path")))
    files = paths.join(segments, "segment", "full")
    files.write.parquet(f"{notes}/files")
    files = spark.read.parquet(f"{notes}/files")

    _train_missing(spark, files.filter("file_path is not null"), root, work, now)
    trimmed = files.filter("surplus and not missing").select("segment")
    if not trimmed.isEmpty():
        over = _stored(spark, sink).join(trimmed, "segment", "left_semi")
        staged = exports.stage_documents(_without_surplus(over, compared), f"{notes}/kept")
        exports.replace_documents(staged, sink)
        # Nothing that stays names an index and segment of which all documents go.
        emptied = compared.groupBy(*_PLACE).agg(F.sum("n_archived").alias("n")).filter("n = 0").join(trimmed, "segment", "left_semi")
        for row in emptied.toLocalIterator():
            exports.write_documents(staged.limit(0).drop("segment"), sink, row["index_name"], row["segment"])

    after = _stored(spark, sink).groupBy("segment").agg(F.count("*").alias("docs_after"))
    return files.filter(F.col("file_path").isNotNull()).join(after, "segment", "left").select(
        "file_path",
        "n_rows",
        "docs_before",
        F.coalesce("docs_after", F.lit(0)).alias("docs_after"),
        times.train_index(F.col("file_path")).alias("train_index"),
        times.predict_index(F.col("file_path")).alias("predict_index"),
    )


def _train_missing(spark: SparkSession, files: DataFrame, root: str, work: str, now: int) -> None:
    """Run the training cycle of each file with missing documents, read from its archive path."""

    def missing():
        parent = None
        for row in files.orderBy(times.file_epoch(F.col("file_path")).asc_nulls_last(), "file_path").toLocalIterator():
            if row["missing"]:
                yield training.Cycle(row["file_path"], row["segment"], parent)
            parent = row["segment"]

    for cycles in batched(missing(), archive.FILES_AT_ONCE):
        rows = archive.read_archive_files(spark, {cycle.path: root + cycle.path for cycle in cycles})
        staged = training.stage_by_file(rows, storage.work_dir(spark, "missing"))
        training.run_cycles(spark, staged, cycles, now, work)


def announced(files: DataFrame, events: DataFrame) -> DataFrame:
    """``files`` with ``n_events``, the file events that name each exactly."""
    named = events.select(F.try_validate_utf8(F.col("value").cast("string")).alias("file_path"))
    counts = named.groupBy("file_path").agg(F.count("*").alias("n_events"))
    return files.join(counts, "file_path", "left").withColumn("n_events", F.coalesce("n_events", F.lit(0)))
