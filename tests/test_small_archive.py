"""Archive, crawl and model jobs on a small made-up archive, with values worked out by hand."""

import datetime

import pytest

from ratewise.functions import times
from ratewise.plans import crawl, learn
from ratewise.sources import storage

DAY_1, DAY_2 = "/reviews/archive/2026/3/1/reviews.1772352000.avro", "/reviews/archive/2026/3/2/reviews.1772438400.avro"
LONELY = "/reviews/archive/2026/3/9/reviews.1773043200.avro"
SCHEMA = "title string, rating float, content string, category string, asin string, price float, crawled_timestamp long, file_path string"


@pytest.fixture(scope="module")
def tables(spark):
    """Two files of clear opinions, and one that holds a single test row."""
    from ratewise.operators import split

    rows = [
        (f"t{i}", 5.0 if i % 2 else 1.0, f"{'wonderful' if i % 2 else 'terrible'} thing {i}", "toys", "BX", 2.5, 1772350000 + i, path)
        for path in (DAY_1, DAY_2)
        for i in range(30)
    ]
    single = [(f"t{i}", 5.0, "wonderful", "toys", "BY", None, None, LONELY) for i in range(30)]
    one = split.split_train_test(spark.createDataFrame(single, SCHEMA))[1].limit(1)
    folder = storage.work_dir(spark, "tables")
    spark.createDataFrame(rows, SCHEMA).unionAll(one).write.parquet(f"{folder}/archived_reviews.parquet")
    lines = [(1, "toys"), (2, ""), (3, "smart-home ")]
    spark.createDataFrame(lines, "line_no int, line string").write.parquet(f"{folder}/crawl_categories.parquet")
    return folder


def test_categories_are_read_as_written(spark, tables):
    assert {tuple(r) for r in crawl.read_crawl_categories(spark, tables).collect()} == {(1, "toys"), (2, ""), (3, "smart-home ")}


def test_frontiers(spark, tables):
    pages = crawl.listing_frontier(spark, tables).filter("line_no = 1").collect()
    assert sorted(r.page for r in pages) == list(range(2, 201))
    assert "https://market.example/s?i=toys&page=7" in {r.url for r in pages}
    listed = spark.createDataFrame([(1, "BX"), (1, "BX"), (2, "BX")], "crawl_id long, asin string")
    assert sorted((r.crawl_id, r.page) for r in crawl.crawl.review_frontier(listed).collect()) == [(c, p) for c in (1, 2) for p in range(1, 101)]


def test_times_and_dates(spark):
    row = spark.createDataFrame([(1675209600, DAY_1)], "at long, path string")
    found = row.select(times.document_time(row.at), times.batch_date(row.path), times.train_index(row.path), times.predict_index(row.path))
    assert tuple(found.first()) == ("2023-02-01T00:00:00.000+0000", "03-01-2026", "train_data.03-01-2026", "predict_data.03-01-2026")


def test_whitespace_tokens(spark):
    rows = spark.createDataFrame([("Not bad,  at all! ",), (None,)], "content string")
    found = learn.model.whitespace_tokenize(rows).collect()
    assert [r.words for r in found] == [["not", "bad,", "", "at", "all!"], [""]]


def test_saved_models_score_alike(spark, tables):
    scored = learn.score_with_saved_model(spark, tables).first()
    assert scored.n_rows == scored.n_equal == 61
    quality = learn.train_baseline_model(spark, tables).first()
    assert quality.f1 > quality.f1_majority


def test_a_rewritten_archive_gets_a_new_model(spark, tables, monkeypatch):
    """The model of an unchanged archive is loaded; one of other files under the same names is trained."""
    folder, trained = storage.work_dir(spark, "rewritten"), []
    monkeypatch.setattr(learn.model, "train", lambda *_: trained.append(1))
    monkeypatch.setattr(learn.model, "save_model", lambda *_: "somewhere")
    monkeypatch.setattr(learn.model, "load_model", lambda path: path)
    rows = spark.read.parquet(f"{tables}/archived_reviews.parquet")
    for n_rows, times_trained in ((20, 1), (None, 1), (40, 2)):
        if n_rows:
            rows.limit(n_rows).write.mode("overwrite").parquet(f"{folder}/archived_reviews.parquet")
        assert learn._saved_model(spark, folder) == "somewhere"
        assert len(trained) == times_trained


def test_a_file_without_training_rows_keeps_its_row(spark, tables):
    found = {r.file_path: r for r in learn.refit_saved_recipe(spark, tables).collect()}
    assert list(found) and found[LONELY].n_train == 0 and all(r.same_as_fresh for r in found.values())
    assert found[LONELY].parent == found[DAY_2].version and found[DAY_2].parent == found[DAY_1].version


def test_quality_drift(spark, tables):
    found = {r.file_path: r for r in learn.model_quality_drift(spark, tables).collect()}
    first, second, lonely = found[DAY_1], found[DAY_2], found[LONELY]
    assert (first.prev_file, first.n_prev_test, first.prev_f1) == (None, None, None)
    assert (second.prev_file, second.n_prev_test) == (DAY_1, first.n_test)
    assert second.prev_f1 == first.f1 == 1.0
    assert (lonely.prev_file, lonely.n_test, lonely.f1, lonely.prev_f1) == (DAY_2, 1, None, None)


def test_tuning_prefers_strong_regularization_on_ties(spark, tables):
    found = {r.reg_param: r for r in learn.tune_rating_model(spark, tables).collect()}
    best = max(found.values(), key=lambda r: (r.mean_f1, r.reg_param))
    assert [r.reg_param for r in found.values() if r.chosen] == [best.reg_param]
    assert {r.reg_param for r in found.values() if r.test_f1 is not None} == {best.reg_param}


def test_whole_archive_fits_run_one_at_a_time(spark, tables, monkeypatch):
    """The driver has room for the optimizer of one fit, however many folds there are."""
    running, most, fit = [], [], learn.model.Pipeline.fit

    def counted(self, *args):
        running.append(1)
        most.append(len(running))
        try:
            return fit(self, *args)
        finally:
            running.pop()

    monkeypatch.setattr(learn.model.Pipeline, "fit", counted)
    assert learn.find_contradicting_ratings(spark, tables).count() == 61
    assert len(most) == 5 and max(most) == 1
