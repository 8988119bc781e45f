"""One rating model that goes on learning from archive file to archive file.

The model is multinomial naive Bayes over hashed term counts.  All that it
knows of the reviews behind it are, per rating, their number and the sum of
their term counts, so adding a file's sums to the last version's gives exactly
the model that all files together would give, without reading old files again.

The versions of up to ``training.FILES_AT_ONCE`` files share their Spark jobs:
a version's sums are running sums over the files, per rating and term.

Each version is kept under its name: what it knows in the table ``sums``, and
a ``model`` (a saved MLlib pipeline that takes prepared tokens) made from that.
The ``reports`` of files learned together are written last.  Versions without
a report were cut off and are made anew from the last one that has it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.functions import times
from ratewise.operators import file_models, metrics, model, training
from ratewise.sources import storage

# Added to the count of each hashed term.  It is small because most of the buckets stay empty.
SMOOTHING = 1e-4
# Saved models that are written at a time; each is a few lines of text.
PARALLEL_SAVES = 8

REPORT = (
    "file_path string, version string, version_no int, n_train bigint, n_test bigint, n_seen bigint, f1 double, f1_majority double"
)
# Per version and rating: the number of reviews, and the buckets of their terms with the sum of each one's counts.
SUMS = "version string, rating int, n bigint, buckets array<int>, counts array<double>"
# Stands for the review itself among the buckets of its terms.
_REVIEW = -1


def _hashing() -> HashingTF:
    return HashingTF(inputCol="process", outputCol="features", numFeatures=model.DEFAULT_NUM_FEATURES)


def add_up(known: DataFrame | None, train: DataFrame) -> DataFrame:
    """Per rating the number of reviews and the sum of their term counts, of earlier versions and new rows."""
    rows = _hashing().transform(train).select("rating", F.lit(1).cast("bigint").alias("n"), "features")
    rows = rows if known is None else rows.unionAll(known.select("rating", "n", "features"))
    return rows.groupBy("rating").agg(F.sum("n").alias("n"), Summarizer.sum(F.col("features")).alias("features"))


def fit_sums(sums: DataFrame) -> PipelineModel:
    """The model of all reviews behind ``sums``, which has one row per rating."""
    ratings = [r["rating"] for r in sums.select("rating").orderBy("rating").collect()]
    mean = F.transform(vector_to_array("features"), lambda x: x / F.col("n"))
    numbered = F.array_position(F.array(*[F.lit(r) for r in ratings]), F.col("rating")) - 1
    rows = sums.select(numbered.cast("double").alias("class"), F.col("n").cast("double").alias("weight"), array_to_vector(mean).alias("features"))
    bayes = NaiveBayes(smoothing=SMOOTHING, labelCol="class", weightCol="weight", predictionCol="place").fit(rows)
    named = SQLTransformer(statement=f"SELECT *, array({', '.join(map(str, ratings))})[int(place)] AS prediction FROM __THIS__")
    return PipelineModel([_hashing(), bayes, named])


@F.udf(VectorUDT())
def _vector(buckets, counts):
    return SparseVector(model.DEFAULT_NUM_FEATURES, buckets, counts)


class KeptVersion(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """MLlib stage: the ``prediction`` for prepared tokens by a version in a ``SUMS`` table."""

    folder = Param(Params._dummy(), "folder", "where the sums of all versions are kept", TypeConverters.toString)
    version = Param(Params._dummy(), "version", "the version that predicts", TypeConverters.toString)

    @keyword_only
    def __init__(self, folder: str = "", version: str = ""):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        kept = _kept(dataset.sparkSession, self.getOrDefault("folder"), self.getOrDefault("version")).filter("rating is not null")
        return fit_sums(kept.select("rating", "n", _vector("buckets", "counts").alias("features"))).transform(dataset)


def _kept(spark: SparkSession, folder: str, *versions: str) -> DataFrame:
    return spark.read.schema(SUMS).parquet(folder).filter(F.col("version").isin(*versions))


def running_sums(train: DataFrame, numbers: DataFrame, known: DataFrame | None) -> DataFrame:
    """What each version knows (``SUMS``): the sums of ``known`` and of all files up to its own.

    ``train`` has prepared rows with the ``version`` of their file, ``numbers``
    the ``version`` and ``number`` of every file, counted from 1.
    """
    hashed = model.hashed_term_counts(train, "process").join(F.broadcast(numbers), "version")
    # The review itself counts as one more term.
    with_itself = F.arrays_zip(F.concat(F.array(F.lit(_REVIEW)), "buckets"), F.concat(F.array(F.lit(1.0)), "counts"))
    added = hashed.select("number", "rating", F.inline(with_itself).alias("bucket", "count"))
    if known is not None:
        pairs = F.arrays_zip(F.concat(F.array(F.lit(_REVIEW)), "buckets"), F.concat(F.array(F.col("n").cast("double")), "counts"))
        added = added.unionAll(known.select(F.lit(1), "rating", F.inline(pairs).alias("bucket", "count")))
    # One row per file at most for each rating and bucket.
    steps = added.groupBy("number", "rating", "bucket").agg(F.sum("count").alias("count"))
    order = Window.partitionBy("rating", "bucket").orderBy("number")
    total, until = F.sum("count").over(order), F.lead("number").over(order)
    last = numbers.agg(F.max("number").alias("last"))
    spans = steps.select("number", "rating", "bucket", total.alias("total"), until.alias("until")).crossJoin(F.broadcast(last))
    each = spans.select(F.explode(F.sequence("number", F.coalesce(F.col("until") - 1, "last"))).alias("number"), "rating", "bucket", "total")
    terms = F.sort_array(F.collect_list(F.when(F.col("bucket") != _REVIEW, F.struct("bucket", "total"))))
    n = F.max(F.when(F.col("bucket") == _REVIEW, F.col("total"))).cast("bigint")
    sums = each.groupBy("number", "rating").agg(n.alias("n"), terms.alias("terms")).join(F.broadcast(numbers), "number")
    return sums.select("version", "rating", "n", F.col("terms.bucket").alias("buckets"), F.col("terms.total").alias("counts"))


def _judge(test: DataFrame, sums: DataFrame) -> DataFrame:
    """Each test row's ``version`` and ``rating``, the ``prediction`` of that version and the most ``common`` rating it has seen."""

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        found = common = pa.nulls(len(rows), pa.int32())
        known = known.filter(known.column("rating").is_valid()).sort_by("rating")
        if len(known) and len(rows):
            ratings, seen = (known.column(name).to_numpy() for name in ("rating", "n"))
            row, bucket, count = file_models.terms(rows)
            scores = np.empty((len(known), len(rows)))
            for k, n in enumerate(seen):
                sums = np.full(model.DEFAULT_NUM_FEATURES, SMOOTHING)
                sums[known.column("buckets")[k].values.to_numpy()] += known.column("counts")[k].values.to_numpy()
                weights = np.log(sums) - np.log(sums.sum())
                scores[k] = np.bincount(row, count * weights[bucket], len(rows)) + np.log(n + SMOOTHING)
            found = pa.array(ratings[np.argmax(scores, axis=0)], pa.int32())
            common = pa.array(np.full(len(rows), ratings[np.argmax(seen)]), pa.int32())
        return pa.table([rows.column("version"), rows.column("rating"), found, common], ["version", "rating", "prediction", "common"])

    hashed = model.hashed_term_counts(test, "process").select("version", "rating", "buckets", "counts")
    return hashed.groupBy("version").cogroup(sums.groupBy("version")).applyInArrow(score, "version string, rating int, prediction int, common int")


def _reports(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.schema(REPORT).option("recursiveFileLookup", "true").parquet(f"{work}/reports")


def _quality(confusion: DataFrame) -> dict[str, float]:
    found = metrics.weighted_f1_from_labels(metrics.per_label_f1(confusion, ["version"]), ["version"])
    return {row["version"]: row["weighted_f1"] for row in found.collect()}


def learn_files(spark: SparkSession, reviews: DataFrame, work: str) -> DataFrame:
    """Learn every archive file that the model under ``work`` doesn't know yet, in order of their times.

    Files without a time come first.  One row per file learned so far:
    file_path, version, version_no (from 1), n_train and n_test rows, n_seen
    training rows up to this file, f1 of this version on the file's test rows
    and f1_majority of always predicting the most common rating seen.
    """
    last = None
    if storage.exists(spark, f"{work}/reports"):
        reports = _reports(spark, work)
        last = reports.orderBy(F.col("version_no").desc()).first()
        reviews = reviews.join(reports.select("file_path"), "file_path", "left_anti")
    new = training.stage_by_file(reviews, storage.work_dir(spark, "files"))
    previous, number, seen = (last["version"], last["version_no"], last["n_seen"]) if last else (None, 0, 0)
    order = times.file_epoch(F.col("file_path")).asc_nulls_first()
    sizes = new.groupBy("file_path", "version").agg(F.count_if(F.col("part") == 0).alias("n_train"), F.count_if(F.col("part") == 1).alias("n_test"))
    for files in batched(sizes.orderBy(order, "file_path").toLocalIterator(), training.FILES_AT_ONCE):
        versions = [row["version"] for row in files]
        _learn(spark, new.filter(F.col("version").isin(*versions)), versions, previous, work)
        confusion = _confusion(spark, new.filter(F.col("version").isin(*versions)), versions, work).cache()
        f1, majority = _quality(confusion), _quality(confusion.withColumn("prediction", F.col("common")))
        confusion.unpersist()
        report = []
        for row in files:
            number, seen = number + 1, seen + row["n_train"]
            scores = (f1.get(row["version"]), majority.get(row["version"])) if seen else (None, None)
            report.append((row["file_path"], row["version"], number, row["n_train"], row["n_test"], seen, *scores))
        spark.createDataFrame(report, REPORT).coalesce(1).write.mode("overwrite").parquet(f"{work}/reports/{versions[0]}")
        previous = versions[-1]
    return _reports(spark, work) if number else spark.createDataFrame([], REPORT)


def _learn(spark: SparkSession, rows: DataFrame, versions: list[str], previous: str | None, work: str) -> None:
    """Make and save these versions, each from the one before."""
    folder = f"{work}/sums"
    numbers = spark.createDataFrame(list(enumerate(versions, 1)), "number int, version string")
    known = _kept(spark, folder, previous) if previous else None
    sums = running_sums(rows.filter("part = 0"), numbers, known)
    by_version = sums.repartition("version").write.partitionBy("version").option("partitionOverwriteMode", "dynamic")
    by_version.mode("overwrite").parquet(folder)

    def save(version: str) -> None:
        model.save_model(PipelineModel([KeptVersion(folder=folder, version=version)]), f"{work}/versions/{version}/model")

    with ThreadPoolExecutor(PARALLEL_SAVES) as pool:
        list(pool.map(save, versions))


def _confusion(spark: SparkSession, rows: DataFrame, versions: list[str], work: str) -> DataFrame:
    """Test rows of each version's own file per rating, prediction and most common rating."""
    judged = _judge(rows.filter("part = 1"), _kept(spark, f"{work}/sums", *versions))
    return metrics.confusion_counts(judged, ["version", "common"], "rating")
