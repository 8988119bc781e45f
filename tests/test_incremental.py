"""The model that learns across files, on a small made-up archive."""

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from ratewise.operators import incremental, model, prepare, split
from ratewise.sources import storage

DAY = "/reviews/archive/2026/3/{0}/reviews.177{0}352000.avro"
SCHEMA = "title string, rating float, content string, category string, asin string, price float, crawled_timestamp long, file_path string"


def _reviews(spark, *paths):
    rows = [
        (f"t{i}", 5.0 if i % 3 else 2.0, f"{'wonderful' if i % 3 else 'terrible'} thing {i}", "toys", "BX", 2.5, i, path)
        for path in paths
        for i in range(40)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_versions_build_on_each_other_and_a_second_run_learns_nothing_twice(spark):
    work = storage.work_dir(spark, "learn-test")
    early, late, undated = DAY.format(2), DAY.format(4), "/reviews/archive/old.avro"
    first = {r.file_path: r for r in incremental.learn_files(spark, _reviews(spark, early, undated), work).collect()}
    assert [first[p].version_no for p in (undated, early)] == [1, 2]
    both = {r.file_path: r for r in incremental.learn_files(spark, _reviews(spark, early, undated, late), work).collect()}
    assert {p: both[p] for p in first} == first
    assert both[late].version_no == 3 and both[late].n_seen == sum(r.n_train for r in both.values())
    assert all(r.n_train + r.n_test == 40 and r.f1 == 1.0 > r.f1_majority for r in both.values())
    saved = model.load_model(f"{work}/versions/{both[late].version}/model")
    asked = prepare.preprocess_reviews(spark.createDataFrame([("wonderful",), ("terrible",)], "content string"))
    assert [r.prediction for r in saved.transform(asked).collect()] == [5, 2]


def test_sums_give_the_model_of_all_rows(spark):
    """Learning in two steps gives the probabilities of one fit on all rows."""
    rows = prepare.preprocess_reviews(_reviews(spark, "a")).withColumn("rating", (F.col("rating") == 5).cast("int"))
    parts = [rows.filter("crawled_timestamp < 15"), rows.filter("crawled_timestamp >= 15")]
    fitted = incremental.fit_sums(incremental.add_up(incremental.add_up(None, parts[0]), parts[1])).stages[1]
    whole = NaiveBayes(smoothing=incremental.SMOOTHING, labelCol="rating").fit(incremental._hashing().transform(rows))
    assert abs(fitted.theta.toArray() - whole.theta.toArray()).max() < 1e-9
    assert abs(fitted.pi.toArray() - whole.pi.toArray()).max() < 1e-9


def test_files_without_training_rows(spark):
    single = split.split_train_test(_reviews(spark, DAY.format(2)))[1].limit(1)
    row = incremental.learn_files(spark, single, storage.work_dir(spark, "learn-none")).first()
    assert (row.n_train, row.n_test, row.n_seen, row.f1, row.f1_majority) == (0, 1, 0, None, None)
    assert incremental.learn_files(spark, single.limit(0), storage.work_dir(spark, "learn-empty")).isEmpty()


def test_more_files_are_learned_in_the_same_jobs(spark):
    """Only the threads that save the models, whose jobs aren't in this group, do more for more files."""

    def jobs(n_files):
        spark.sparkContext.setJobGroup(group := f"learning {n_files} files", "")
        learned = incremental.learn_files(spark, _reviews(spark, *map(DAY.format, range(1, n_files + 1))), storage.work_dir(spark, "learn-many"))
        assert learned.count() == n_files
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    try:
        few, many = jobs(2), jobs(8)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < many <= few + 5
