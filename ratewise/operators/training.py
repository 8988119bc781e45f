"""One training cycle per archive file: split, fit, score, export, register.

A cycle takes the rows of one archive file (a bounded batch: a file closes
once its data passes 10 MiB), splits them 80/20 with the seeded row hash,
fits the rating model on the training part, scores the test part, and writes

* the training rows to the daily index ``train_data.<batch date>``,
* the scored test rows to ``predict_data.<batch date>``,
* the fitted model under its version name, and
* one registry row (version, parent, file, counts, F1).

Every output is keyed by the cycle's version and replaced, never appended,
so a cycle that is replayed after a failure leaves exactly one copy of each.
The weighted F1 and the counts are read back from the written documents, so
the registry reports what the indices actually received.

The cycles of up to ``FILES_AT_ONCE`` files share their Spark jobs, with a
task for the model of each file.  So neither the number of jobs nor what the
driver holds grows with the number of files.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ratewise.functions import times
from ratewise.operators import file_models, metrics, prepare, split
from ratewise.sources import exports, storage

# Files whose cycles run together; the driver never lists a whole archive.
FILES_AT_ONCE = 1_000

# Version names: multi-class_<flush time yyyyMMddHHmmss>_<file id>.
VERSION_PREFIX = "multi-class"

REGISTRY_SCHEMA = StructType(
    [
        StructField("version", StringType()),
        StructField("parent", StringType()),
        StructField("file_path", StringType()),
        StructField("batch_date", StringType()),
        StructField("n_rows", LongType()),
        StructField("n_train", LongType()),
        StructField("n_test", LongType()),
        StructField("f1", DoubleType()),
        StructField("train_index", StringType()),
        StructField("predict_index", StringType()),
    ]
)


def file_epoch(path: str) -> int | None:
    """The first run of ten digits in a file name, as epoch seconds."""
    name = path.rsplit("/", 1)[-1]
    run = 0
    for i, ch in enumerate(name):
        run = run + 1 if ch.isdigit() and ch.isascii() else 0
        if run == 10:
            return int(name[i - 9 : i + 1])
    return None


def batch_date(epoch: int | None) -> str | None:
    if epoch is None:
        return None
    return _dt.datetime.fromtimestamp(epoch, tz=_dt.timezone.utc).strftime("%m-%d-%Y")


def index_name(prefix: str, date: str | None) -> str:
    """A daily index; files without a time in their name share one."""
    return f"{prefix}{date or 'undated'}"


def version_name(path: str) -> str:
    """``multi-class_<yyyyMMddHHmmss>_<file id>`` from the file's flush time.

    The id ends in a hash of the whole path, as files of different folders may share a name.
    """
    epoch = file_epoch(path)
    stamp = (
        _dt.datetime.fromtimestamp(epoch, tz=_dt.timezone.utc).strftime("%Y%m%d%H%M%S")
        if epoch is not None
        else "00000000000000"
    )
    file_id = str(epoch) if epoch is not None else re.sub("[^A-Za-z0-9-]", "_", path.rsplit("/", 1)[-1])
    return f"{VERSION_PREFIX}_{stamp}_{file_id}_{hashlib.sha256(path.encode()).hexdigest()[:8]}"


def version_text(path: Column) -> Column:
    """:func:`version_name` as a column expression."""
    epoch = times.file_epoch(path)
    stamp = F.coalesce(F.date_format(F.timestamp_seconds(epoch), "yyyyMMddHHmmss"), F.lit("00000000000000"))
    file_id = F.coalesce(epoch.cast("string"), F.regexp_replace(times.file_name(path), "[^A-Za-z0-9-]", "_"))
    return F.concat_ws("_", F.lit(VERSION_PREFIX), stamp, file_id, F.substring(F.sha2(path, 256), 1, 8))


def files_in_order(reviews: DataFrame, path_col: str = "file_path") -> Iterator[str]:
    """Distinct archive files, in order of the epoch in their names (then name), fetched piece by piece."""
    epoch = times.file_epoch(F.col(path_col)).asc_nulls_last()
    return (row[0] for row in reviews.select(path_col).distinct().orderBy(epoch, path_col).toLocalIterator())


def split_and_prepare(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and test parts, each through text preparation.

    The split hashes the raw record fields, so it is taken before the rating
    becomes an integer label: a row lands in the same part whichever table
    or file it is split with.
    """
    train_raw, test_raw = split.split_train_test(rows)
    return prepare.preprocess_reviews(train_raw), prepare.preprocess_reviews(test_raw)


def stage_by_file(reviews: DataFrame, staging: str) -> DataFrame:
    """The archive split and prepared once, with one folder per file, read back with ``part`` and ``version``.

    A cycle then reads its file's folder alone (:func:`staged_parts`), so N
    cycles cost one pass plus N small reads, however many files there are.
    The write also cuts the lineage of the input.
    """
    prepared = prepare.preprocess_reviews(split.with_part(reviews))
    named = prepared.withColumn("version", version_text(F.col("file_path")))
    # Spark cuts a large file into several partitions and puts small ones together.
    named.hint("rebalance", "version").write.mode("overwrite").partitionBy("version").parquet(staging)
    return reviews.sparkSession.read.schema(named.schema).parquet(staging)


def staged_parts(staged: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Prepared training and test rows of one file that :func:`stage_by_file` has written."""
    rows = staged.filter(F.col("version") == version_name(path)).drop("version")
    return rows.filter("part = 0").drop("part"), rows.filter("part = 1").drop("part")


@dataclass(frozen=True)
class Cycle:
    """One archive file to train on, the version this makes and the version before it."""

    path: str
    version: str
    parent: str | None

    @property
    def date(self) -> str | None:
        return batch_date(file_epoch(self.path))

    @property
    def indices(self) -> tuple[str, str]:
        return index_name(times.TRAIN_INDEX_PREFIX, self.date), index_name(times.PREDICT_INDEX_PREFIX, self.date)


def run_cycle(
    spark: SparkSession,
    rows: DataFrame,
    file_path: str,
    now: int,
    work: str,
    version: str,
    parent: str | None,
    search_index: exports.SearchIndex | None = None,
) -> dict:
    """:func:`run_cycles` for one file with these ``rows``; its registry row."""
    staged = stage_by_file(rows.withColumn("file_path", F.lit(file_path)), storage.work_dir(spark, "cycle"))
    return run_cycles(spark, staged, [Cycle(file_path, version, parent)], now, work, search_index)[0]


def run_cycles(
    spark: SparkSession,
    staged: DataFrame,
    cycles: Sequence[Cycle],
    now: int,
    work: str,
    search_index: exports.SearchIndex | None = None,
) -> list[dict]:
    """Train on each file and write both exports, the model and the registry row; the registry rows in order.

    ``staged`` holds the files' rows (:func:`stage_by_file`).  A file may have
    several cycles, each with a version of its own.  A file without training
    rows gets no model, and its test rows a NULL prediction; F1 is NULL there
    and where a file has no test rows.  With a ``search_index`` the written
    documents are also appended to that service.
    """
    if not cycles:
        return []
    sink = f"{work}/indices"
    plan = spark.createDataFrame(
        [(version_name(cycle.path), cycle.version, *cycle.indices) for cycle in cycles],
        "version string, segment string, into_train string, into_predict string",
    )
    files = staged.filter(F.col("version").isin(*{version_name(cycle.path) for cycle in cycles}))
    rows = files.join(F.broadcast(plan), "version").drop("version")
    train, test = rows.filter("part = 0"), rows.filter("part = 1")

    file_models.save(file_models.fit_each(train, "segment"), f"{work}/models")
    models = file_models.load(spark, f"{work}/models").filter(F.col("version").isin(*{cycle.version for cycle in cycles}))
    scored = file_models.predict_each(models, test, "segment")
    segment = F.col("segment")
    exports.replace_documents(exports.training_documents(train, now, F.col("into_train"), segment), sink)
    exports.replace_documents(exports.prediction_documents(scored, now, F.col("into_predict"), segment), sink)
    # A part without rows still replaces what its segment held before.
    filled = {tuple(row) for row in rows.select("segment", "part").distinct().collect()}
    for cycle in cycles:
        for part, index in enumerate(cycle.indices):
            if (cycle.version, part) not in filled:
                exports.write_documents(exports.no_documents(spark).drop("segment"), sink, index, cycle.version)
    if search_index:
        for cycle in cycles:
            for index, prediction in zip(cycle.indices, (False, True)):
                search_index.append(exports.read_segment(spark, sink, index, cycle.version, prediction), index, cycle.version)

    found = _registry_rows(spark, sink, cycles)
    registry = spark.createDataFrame([tuple(row[name] for name in REGISTRY_SCHEMA.names) for row in found], REGISTRY_SCHEMA)
    by_version = registry.coalesce(1).write.partitionBy("version").option("partitionOverwriteMode", "dynamic")
    by_version.mode("overwrite").parquet(f"{work}/registry")
    return found


def _registry_rows(spark: SparkSession, sink: str, cycles: Sequence[Cycle]) -> list[dict]:
    """What the indices received from each cycle, with the F1 of its predictions."""
    places = [(index, cycle.version) for cycle in cycles for index in cycle.indices]
    written = exports.read_segments(spark, sink, places)
    tested = F.col("index_name").startswith(times.PREDICT_INDEX_PREFIX)
    counted = metrics.confusion_counts(written, ["segment", tested.alias("tested")], "rating").cache()
    sizes = {(r["segment"], r["tested"]): r["n"] for r in counted.groupBy("segment", "tested").agg(F.sum("n_rows").alias("n")).collect()}
    per_label = metrics.per_label_f1(counted.filter("tested"), ["segment"])
    quality = {r["segment"]: r["weighted_f1"] for r in metrics.weighted_f1_from_labels(per_label, ["segment"]).collect()}
    counted.unpersist()
    rows = []
    for cycle in cycles:
        n_train, n_test = (sizes.get((cycle.version, tested), 0) for tested in (False, True))
        rows.append(
            {
                "version": cycle.version,
                "parent": cycle.parent,
                "file_path": cycle.path,
                "batch_date": cycle.date,
                "n_rows": n_train + n_test,
                "n_train": n_train,
                "n_test": n_test,
                "f1": quality.get(cycle.version) if n_train else None,
                "train_index": cycle.indices[0] if cycle.date else None,
                "predict_index": cycle.indices[1] if cycle.date else None,
            }
        )
    return rows


def read_registry(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.parquet(f"{work}/registry")


def train_each_file(spark: SparkSession, reviews: DataFrame, work: str, now: int) -> DataFrame:
    """Run one cycle per archive file; the registry of all cycles.

    Files are taken in order of their flush epoch; each cycle's parent is the
    previous file's version.
    """
    staged = stage_by_file(reviews, f"{work}/by_file")
    last = None
    for files in batched(files_in_order(staged), FILES_AT_ONCE):
        versions = [version_name(path) for path in files]
        cycles = [Cycle(*names) for names in zip(files, versions, [last, *versions[:-1]])]
        run_cycles(spark, staged, cycles, now, work)
        last = versions[-1]
    return read_registry(spark, work)


def quality_drift(spark: SparkSession, work: str) -> DataFrame:
    """Each file's model judged on the held-out rows of the file before it, next to its own.

    ``work`` is where :func:`train_each_file` has trained the files.  One row
    per file in the order of the times in their names: prev_file, n_test and
    n_prev_test, f1 and prev_f1.  A score is NULL without held-out rows or a model.
    """
    registry = read_registry(spark, work).select("file_path", "version", "n_train", "n_test", "f1")
    in_order = registry.orderBy(times.file_epoch(F.col("file_path")).asc_nulls_first(), "file_path")
    files = [row["file_path"] for row in in_order.select("file_path").toLocalIterator()]
    links = spark.createDataFrame([(b, a) for a, b in pairwise(files)], "file_path string, prev_file string")

    judges = registry.filter("n_train > 0").join(links, "file_path").select(F.col("version").alias("judge"), F.col("prev_file").alias("file_path"))
    held_out = spark.read.parquet(f"{work}/by_file").filter("part = 1").select("file_path", "rating", "process")
    scored = file_models.predict_each(file_models.load(spark, f"{work}/models"), held_out.join(judges, "file_path"), "judge")
    quality = metrics.weighted_f1(scored, by=["judge"], label="rating").select(F.col("judge").alias("version"), F.col("weighted_f1").alias("prev_f1"))
    tested = registry.select(F.col("file_path").alias("prev_file"), F.col("n_test").alias("n_prev_test"))
    return (
        registry.join(links, "file_path", "left")
        .join(tested, "prev_file", "left")
        .join(quality, "version", "left")
        .select("file_path", "prev_file", "n_test", "n_prev_test", "f1", "prev_f1")
    )


def exported_documents(spark: SparkSession, work: str) -> tuple[DataFrame, DataFrame]:
    """All training and prediction documents the cycles wrote."""
    sink = f"{work}/indices"
    docs_train = exports.read_documents(spark, sink).filter(
        F.col("index_name").startswith(times.TRAIN_INDEX_PREFIX)
    )
    docs_pred = exports.read_documents(spark, sink, prediction=True).filter(
        F.col("index_name").startswith(times.PREDICT_INDEX_PREFIX)
    )
    return docs_train, docs_pred
