"""Single operators of the crawl, archive and training services, on made-up rows."""

import datetime

from pyspark.ml import Pipeline

from ratewise.operators import crawl, model, prepare, segments, training
from ratewise.sources import storage

FETCH = "fetch_id long, crawl_id long, asin string, page int, attempt int, url string, fetched_at timestamp, status int, html string"
REVIEW = "title string, rating float, content string, category string, asin string, price float, crawled_timestamp long"
PATH = "/reviews/archive/2026/3/5/reviews.1772704800.avro"
NOW = 1775001600


def reviews(spark, n=40):
    words = ["love it", "broke fast", "fine enough", "great value", "poor fit"]
    return spark.createDataFrame([("t", float(i % 5 + 1), f"{words[i % 5]} {i // 10}", "Books", "B", None, NOW) for i in range(n)], REVIEW)


def block(title, rating):
    body = '<span data-hook="review-body"><span class="media">x</span><span>body</span></span>'
    return f'<div data-hook="review">{title}{rating}{body}</div>'


def test_forms_of_titles_and_ratings(spark):
    link, span = '<a data-hook="review-title">link</a>', '<span data-hook="review-title"><span>span</span></span>'
    usual = '<i data-hook="review-star-rating"><span>4.0 out of 5 stars</span></i>'
    other = '<i data-hook="cmps-review-star-rating"><span>2.0 out of 5 stars</span></i>'
    german = '<i data-hook="review-star-rating"><span>4,0 von 5 Sternen</span></i>'
    html = block(link, usual) + block(span, other) + block('<a data-hook="review-title"></a>' + span, usual) + block(link, german)
    rows = [(1, 1, "A", 1, 1, "u", datetime.datetime(2026, 3, 1), 200, html), (2, 1, "A", 2, 1, "u", datetime.datetime(2026, 3, 1), 200, "none")]
    fetches = spark.createDataFrame(rows, FETCH)
    pages = crawl.review_pages(fetches)
    found = crawl.filter_valid_reviews(crawl.extract_review_blocks(pages)).orderBy("pos").collect()
    assert [(r.title, r.rating, r.content, r.reject_reason) for r in found] == [
        ("link", 4.0, "body", None),
        ("span", 2.0, "body", None),
        ("", 4.0, "body", "empty_title"),
        ("link", None, "body", "bad_rating"),
    ]
    assert [tuple(r) for r in crawl.review_walk_outcomes(pages).collect()] == [(1, "A", 1, 4, 2, "empty")]
    counted = crawl.cut_off_pagination(crawl.review_pages(fetches, with_blocks=False)).collect()
    assert counted == crawl.cut_off_pagination(pages).collect()


def test_a_product_listed_twice_repeats_its_reviews(spark):
    found = spark.createDataFrame([(1, "A", 1, 1, "t", 5.0, "c")], "crawl_id long, asin string, page int, pos int, title string, rating double, content string")
    listed = [(1, "x", 2, 1, "A", "1.00"), (1, "y", 3, 4, "A", None), (2, "x", 2, 1, "A", None), (1, "x", 2, 2, "B", None)]
    products = spark.createDataFrame(listed, "crawl_id long, category string, page int, pos int, asin string, price_text string")
    joined = crawl.attach_product_context(found, products)
    assert sorted((r.category, r.price_text) for r in joined.collect()) == [("x", "1.00"), ("y", None)]


def test_segments_keep_to_their_size(spark):
    rows = [(p, k, bytearray(100 + k % 7)) for p in (0, 1) for k in range(500)]
    placed = segments.assign_segments(spark.createDataFrame(rows, "partition int, offset long, value binary"), 5_000)
    sizes = placed.groupBy("partition", "_segment").sum("_size").orderBy("partition", "_segment").collect()
    for one in (0, 1):
        own = [r[2] for r in sizes if r[0] == one]
        assert all(abs(size - 5_000) <= 106 for size in own[:-1]) and own[-1] <= 5_106


def test_saved_preparation_and_recipe_work_like_new_ones(spark):
    root = storage.work_dir(spark, "saved")
    rows = reviews(spark)
    Pipeline(stages=[prepare.TextPreparer()]).write().overwrite().save(f"{root}/text")
    again = Pipeline.load(f"{root}/text").fit(rows).transform(rows)
    assert again.select("process").collect() == prepare.TextPreparer().transform(rows).select("process").collect()
    train = prepare.preprocess_reviews(rows)
    loaded = model.load_recipe(model.save_recipe(model.rating_recipe(), f"{root}/recipe"))
    one, other = (model.predict_ratings(recipe.fit(train), train).select("prediction").collect() for recipe in (loaded, model.rating_recipe()))
    assert one == other


def test_files_come_in_order_of_their_flush_time(spark):
    names = ["/a/reviews.1772704900.avro", "/b/reviews.1772704800.avro", "/a/odd.avro", "/a/reviews.1772704800.avro"]
    rows = spark.createDataFrame([(name,) for name in names * 2], "file_path string")
    assert list(training.files_in_order(rows)) == [names[3], names[1], names[0], names[2]]


def test_the_classifier_sees_only_terms_that_tell_rows_apart(spark):
    rows = spark.createDataFrame([(5, ["lamp", "good"]), (1, ["lamp", "bad"]), (5, ["lamp", "good"])], "rating int, process array<string>")
    fitted = model.rating_recipe().fit(rows)
    assert (fitted.stages[-1].numFeatures, model.n_features(fitted)) == (2, 1 << 18)
    assert [r.prediction for r in model.predict_ratings(fitted, rows).collect()] == [5, 1, 5]
    alike = model.rating_recipe().fit(rows.filter("rating = 5"))
    assert [r.prediction for r in model.predict_ratings(alike, rows).collect()] == [5, 5, 5]
