"""Learning jobs over the review archive: text preparation, the rating model,
its quality, per-file training cycles and the daily index exports."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import text, times
from ratewise.operators import incremental, insights, metrics, model, prepare, search, split, training, validation
from ratewise.plans.common import JOB_NOW, table
from ratewise.sources import exports, storage

# Files whose recipe is fitted at a time.  Each fit keeps some 26 coefficient matrices on the driver.
PARALLEL_REFITS = 4


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "archived_reviews")


def _contents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _archive(spark, data_dir).select("content").distinct()


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case letter-only word tokens of each distinct review body."""
    return _contents(spark, data_dir).select("content", text.word_tokens(F.col("content")).alias("tokens"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of each distinct body without English stop words."""
    return _contents(spark, data_dir).select(
        "content", text.without_stop_words(text.word_tokens(F.col("content"))).alias("kept")
    )


def stem_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Porter2 stems of the kept tokens of each distinct body."""
    return _contents(spark, data_dir).select("content", prepare.prepared_tokens(F.col("content")).alias("stems"))


def preprocess_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived row with its integer label and prepared tokens."""
    return prepare.preprocess_reviews(_archive(spark, data_dir))


def whitespace_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older model's white-space tokens of each distinct body."""
    return model.whitespace_tokenize(_contents(spark, data_dir), out="words")


def hash_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term buckets and counts of each distinct body's prepared tokens."""
    prepared = _contents(spark, data_dir).select("content", prepare.prepared_tokens(F.col("content")).alias("process"))
    return model.hashed_term_counts(prepared, "process").select("content", "buckets", "counts")


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive file: rows, and rows in the training and the test part."""
    tagged = split.with_part(_archive(spark, data_dir))
    return tagged.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("part") == 0).cast("long")).alias("n_train"),
        F.sum((F.col("part") == 1).cast("long")).alias("n_test"),
    )


def _whole_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test parts of the whole archive, prepared.

    Tokens are stored once: a fit passes over its rows many times.
    """
    stored = storage.work_dir(spark, "prepared")
    prepare.preprocess_reviews(split.with_part(_archive(spark, data_dir))).write.parquet(stored)
    rows = spark.read.parquet(stored)
    return rows.filter("part = 0").drop("part"), rows.filter("part = 1").drop("part")


def _majority_f1(train: DataFrame, test: DataFrame) -> float:
    """Weighted F1 of always predicting the most common training label."""
    top = metrics.majority_label(train).first()
    scored = test.select(F.col("rating").alias("label"), F.lit(top["majority"] if top else 0).alias("prediction"))
    row = metrics.weighted_f1(scored).first()
    return float(row["weighted_f1"]) if row and row["n_rows"] else None


def _f1(scored: DataFrame) -> tuple[int, float | None]:
    row = metrics.weighted_f1(scored, label="rating").first()
    return (int(row["n_rows"]), float(row["weighted_f1"])) if row and row["n_rows"] else (0, None)


def train_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the rating model on the archive's training part; report its held-out quality."""
    train, test = _whole_split(spark, data_dir)
    fitted = model.train(model.rating_recipe(), train)
    n_test, f1 = _f1(model.predict_ratings(fitted, test))
    return spark.createDataFrame(
        [(train.count(), model.n_classes(fitted), model.n_features(fitted), f1, _majority_f1(train, test))],
        "n_train bigint, n_classes int, n_features int, f1 double, f1_majority double",
    )


def _labelled_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The same split as ``_whole_split``, raw text with integer labels (no tokens)."""
    parts = split.split_train_test(_archive(spark, data_dir))
    return tuple(p.withColumn("rating", prepare.rating_label(F.col("rating"))) for p in parts)


def train_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the older raw-text model on the same split; report its held-out quality."""
    train, test = _labelled_split(spark, data_dir)
    fitted = model.train(model.baseline_recipe(), train)
    n_test, f1 = _f1(model.predict_ratings(fitted, test))
    return spark.createDataFrame(
        [(train.count(), n_test, model.n_classes(fitted), f1, _majority_f1(train, test))],
        "n_train bigint, n_test bigint, n_classes int, f1 double, f1_majority double",
    )


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive's test rows scored by a model fitted on its training part."""
    train, test = _whole_split(spark, data_dir)
    fitted = model.train(model.rating_recipe(), train)
    return model.predict_ratings(fitted, test)


def weighted_f1_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out weighted F1 of the rating model in each category."""
    train, test = _whole_split(spark, data_dir)
    scored = model.predict_ratings(model.train(model.rating_recipe(), train), test)
    return metrics.weighted_f1(scored, by=["category"], label="rating").select(
        "category", F.col("n_rows").alias("n_test"), "weighted_f1"
    )


def compare_baseline_and_rating_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older raw-text model against the prepared-text model on the same held-out rows."""
    train, test = _whole_split(spark, data_dir)
    raw_train, raw_test = _labelled_split(spark, data_dir)
    majority = _majority_f1(raw_train, raw_test)
    rows = []
    for name, recipe, tr, te in (
        ("baseline", model.baseline_recipe(), raw_train, raw_test),
        ("rating", model.rating_recipe(), train, test),
    ):
        n_test, f1 = _f1(model.predict_ratings(model.train(recipe, tr), te))
        rows.append((name, n_test, f1, majority))
    return spark.createDataFrame(rows, "model string, n_test bigint, f1 double, f1_majority double")


def telling_terms_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 terms that best mark each star rating within each category."""
    return insights.telling_terms(prepare.preprocess_reviews(_archive(spark, data_dir)))


def find_contradicting_ratings(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Every archived review with the rating its text suggests, and whether the two contradict.

    Each review is judged by a model that never saw its text.
    """
    stored = storage.work_dir(spark, "folds")
    validation.with_fold(prepare.preprocess_reviews(_archive(spark, data_dir)), folds).write.parquet(stored)
    scored = validation.contradictions(validation.predict_unseen(spark.read.parquet(stored), folds))
    return scored.select("title", "content", "category", "asin", "file_path", "rating", "prediction", "contradicts")


def tune_rating_model(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Choose the regularization by cross-validation on the training part, then save the fitted winner.

    Test rows are scored once, by the chosen model.
    """
    train, test = _whole_split(spark, data_dir)
    fitted, best, found = validation.tune_regularization(validation.with_fold(train, folds), folds)
    model.save_model(fitted, f"{storage.work_dir(spark, 'models')}/{training.VERSION_PREFIX}_tuned")
    _, test_f1 = _f1(model.predict_ratings(fitted, test))
    rows = [(reg, f1, reg == best, test_f1 if reg == best else None) for reg, f1 in found.items()]
    return spark.createDataFrame(rows, "reg_param double, mean_f1 double, chosen boolean, test_f1 double")


def _agreement(first, second, rows: DataFrame) -> DataFrame:
    """Rows scored by two models in one pass: ``a`` and ``b`` predictions."""
    keep = rows.columns
    once = first.transform(rows).select(*keep, F.col("prediction").cast("int").alias("a"))
    return second.transform(once).select(*keep, "a", F.col("prediction").cast("int").alias("b"))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fitted model, load it back, and check both score every row alike."""
    train, _ = _whole_split(spark, data_dir)
    fitted = model.train(model.rating_recipe(), train)
    path = model.save_model(fitted, storage.work_dir(spark, "models") + "/" + training.VERSION_PREFIX + "_whole")
    loaded = model.load_model(path)
    rows = prepare.preprocess_reviews(_archive(spark, data_dir))
    return _agreement(fitted, loaded, rows).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum((F.col("a") == F.col("b")).cast("long")).alias("n_equal")
    )


def _raw_text_model(spark: SparkSession, data_dir: str):
    """A saved and reloaded model whose first stage prepares raw text."""
    train_raw, _ = split.split_train_test(_archive(spark, data_dir))
    labelled = train_raw.withColumn("rating", prepare.rating_label(F.col("rating")))
    fitted = model.train(model.rating_recipe(raw_text=True), labelled)
    path = model.save_model(fitted, storage.work_dir(spark, "models") + "/" + training.VERSION_PREFIX + "_text")
    return model.load_model(path)


def score_unlabelled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score comments that carry only text with a saved raw-text model."""
    loaded = _raw_text_model(spark, data_dir)
    comments = table(spark, data_dir, "pending_comments").select("comment_id", "content")
    direct = model.predict_ratings(loaded, comments).select("comment_id", "prediction")
    by_hand = prepare.preprocess_reviews(comments)
    for stage in loaded.stages[1:]:
        by_hand = stage.transform(by_hand)
    explicit = by_hand.select("comment_id", F.col("prediction").cast("int").alias("_explicit"))
    return direct.join(explicit, "comment_id").select(
        "comment_id", "prediction", (F.col("prediction") == F.col("_explicit")).alias("same_as_explicit")
    )


def score_pending_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a star rating for every pending comment with the saved rating model of this archive.

    The first run on an archive trains and saves the model; later runs load it.
    """
    comments = prepare.preprocess_reviews(table(spark, data_dir, "pending_comments"))
    return model.predict_ratings(_saved_model(spark, data_dir), comments).select("comment_id", "prediction")


def _saved_model(spark: SparkSession, data_dir: str):
    """The rating model of the archive, found by its files, their sizes and times; trained if there is none yet.

    A model is looked up only through its entry, which is written after the
    model is complete.
    """
    files = _archive(spark, data_dir).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    stamp = files.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
    key = hashlib.sha256(f"{data_dir} {tuple(stamp)}".encode()).hexdigest()[:24]
    entry = f"{storage.checkpoint_root(spark)}/saved-models/{key}"
    if not storage.is_complete(spark, entry):
        train, _ = _whole_split(spark, data_dir)
        path = model.save_model(model.train(model.rating_recipe(), train), storage.work_dir(spark, "models"))
        spark.createDataFrame([(path,)], "path string").write.mode("overwrite").parquet(entry)
    return model.load_model(spark.read.parquet(entry).first()["path"])


def find_similar_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five archived reviews most like each pending comment, as a search index ranks them."""
    return search.similar_reviews(_archive(spark, data_dir), table(spark, data_dir, "pending_comments"))


def learn_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model that learns file after file, with its quality after each."""
    return incremental.learn_files(spark, _archive(spark, data_dir), storage.work_dir(spark, "learned")).drop("version")


def refit_saved_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file in flush order: reload the saved recipe, fit it, save it again under a new version.

    A file without training rows passes the recipe on unfitted.
    """
    root = storage.work_dir(spark, "recipes")
    reviews = training.stage_by_file(_archive(spark, data_dir), f"{root}/by_file")

    def versions():
        parent = None
        for path in training.files_in_order(reviews):
            recipe = model.load_recipe(f"{root}/{parent}") if parent else model.rating_recipe()
            version = training.version_name(path)
            model.save_recipe(recipe, f"{root}/{version}")
            yield path, version, parent, recipe
            parent = version

    def refit(job) -> tuple:
        path, version, parent, recipe = job
        train, test = training.staged_parts(reviews, path)
        n_train, same = train.count(), True
        if n_train:
            both = _agreement(recipe.fit(train), model.rating_recipe().fit(train), test)
            same = both.filter(~F.col("a").eqNullSafe(F.col("b"))).isEmpty()
        return path, version, parent, n_train, same

    # Fitting leaves a recipe as it is, so the next file needn't wait for it.
    with ThreadPoolExecutor(max_workers=PARALLEL_REFITS) as pool:
        rows = [row for some in batched(versions(), training.FILES_AT_ONCE) for row in pool.map(refit, some)]
    return spark.createDataFrame(
        rows, "file_path string, version string, parent string, n_train bigint, same_as_fresh boolean"
    )


def _cycles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    work = storage.work_dir(spark, "training")
    registry = training.train_each_file(spark, _archive(spark, data_dir), work, JOB_NOW)
    return registry, work


def run_training_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training cycle per archive file, with both daily exports and a registry row."""
    registry, _ = _cycles(spark, data_dir)
    return registry.select(
        "file_path", "batch_date", "n_rows", "n_train", "n_test", "f1", "train_index", "predict_index"
    )


def model_quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each file's model does on the held-out rows of the file before it."""
    _, work = _cycles(spark, data_dir)
    return training.quality_drift(spark, work)


def export_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of each file as documents of its daily training index."""
    train_raw, _ = split.split_train_test(_archive(spark, data_dir))
    sink = storage.work_dir(spark, "training-indices")
    docs = exports.training_documents(train_raw, JOB_NOW, segment=training.version_text(F.col("file_path")))
    exports.replace_documents(docs, sink)
    return exports.read_documents(spark, sink).drop("segment")


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored test rows of each file's cycle, as documents of its daily prediction index."""
    _, work = _cycles(spark, data_dir)
    _, docs = training.exported_documents(spark, work)
    return docs.drop("segment")


def weighted_f1_by_batch_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled weighted F1 of the per-file cycles that share a batch date."""
    registry, work = _cycles(spark, data_dir)
    _, docs = training.exported_documents(spark, work)
    dated = docs.withColumn("batch_date", F.substring_index("index_name", ".", -1))
    quality = metrics.weighted_f1(dated, by=["batch_date"], label="rating")
    files = registry.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_test").alias("_n_test")
    )
    return files.join(quality, "batch_date", "left").select(
        "batch_date", "n_files", F.col("_n_test").alias("n_test"), "weighted_f1"
    )


def daily_index_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents each daily training and prediction index received from the cycles."""
    registry, work = _cycles(spark, data_dir)
    train_docs, pred_docs = training.exported_documents(spark, work)
    n_train = train_docs.groupBy(F.substring_index("index_name", ".", -1).alias("batch_date")).agg(
        F.count(F.lit(1)).alias("n_train_docs")
    )
    n_pred = pred_docs.groupBy(F.substring_index("index_name", ".", -1).alias("batch_date")).agg(
        F.count(F.lit(1)).alias("n_predict_docs")
    )
    files = _archive(spark, data_dir).groupBy(times.batch_date(F.col("file_path")).alias("batch_date")).agg(
        F.count_distinct("file_path").alias("n_files"), F.count(F.lit(1)).alias("n_rows")
    )
    return (
        files.join(n_train, "batch_date", "left")
        .join(n_pred, "batch_date", "left")
        .select(
            "batch_date",
            "n_files",
            "n_rows",
            F.coalesce("n_train_docs", F.lit(0)).alias("n_train_docs"),
            F.coalesce("n_predict_docs", F.lit(0)).alias("n_predict_docs"),
        )
    )

