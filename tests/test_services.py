"""Crawl caps, number formats, small files, and the archive service's files, on made-up rows."""

import datetime

import pytest

from ratewise.functions.codec import SEPARATOR
from ratewise.operators import crawl, messages, model, training
from ratewise.schemas import MESSAGE_SCHEMA
from ratewise.sources import storage

FETCH = "fetch_id long, crawl_id long, asin string, page int, attempt int, url string, fetched_at timestamp, status int, html string"
NOW = 1775001600


def fetch(i, asin, page, attempt):
    body = '<div data-hook="review"><a data-hook="review-title">t</a></div>'
    return (i, 1, asin, page, attempt, "u", datetime.datetime(2026, 3, 1), 200, body)


def test_attempts_beyond_the_cap_keep_their_page(spark):
    rows = spark.createDataFrame([fetch(1, "late", 1, 12), fetch(2, "deep", 101, 1), fetch(3, "good", 1, 2)], FETCH)
    pages = crawl.review_pages(rows, last_page=crawl.REVIEW_LAST_PAGE)
    found = {r.asin: (r.usable, r.n_attempts) for r in pages.collect()}
    assert found == {"late": (False, 0), "deep": (False, 1), "good": (True, 1)}
    stops = {r.asin: (r.pages_kept, r.stop) for r in crawl.review_walk_outcomes(pages).collect()}
    assert stops == {"late": (0, "empty"), "deep": (0, "missing"), "good": (1, "missing")}


def message(offset, *fields):
    text = SEPARATOR.join(fields)
    return (None, bytearray(text.encode()), "review_raw", 0, offset, datetime.datetime(2026, 3, 1))


def test_numbers_end_at_their_last_digit(spark):
    good = ["t", "5.0", "body", "c", "BX", "1.00", "1774000000"]
    rows = [message(0, *good)]
    rows += [message(k, *[x + "\n" * (i == at) for i, x in enumerate(good)]) for k, at in ((1, 1), (2, 5), (3, 6))]
    checked = messages.quarantine_bad_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    assert [r.offset for r in messages.accepted(checked).collect()] == [0]


@pytest.mark.parametrize("part", ["train", "test"])
def test_a_file_with_an_empty_part_is_exported(spark, part):
    from ratewise.operators import split

    path = f"/reviews/archive/2026/3/1/reviews.{NOW}.avro"
    rows = [("t", float(i % 5 + 1), f"words {i}", "c", "BX", 1.0, NOW, path) for i in range(40)]
    reviews = spark.createDataFrame(rows, "title string, rating float, content string, category string, asin string, price float, crawled_timestamp long, file_path string")
    train, test = split.split_train_test(reviews)
    work = storage.work_dir(spark, "small")
    row = training.run_cycle(spark, train if part == "train" else test, path, NOW, work, "v1", None)
    assert row["f1"] is None
    assert row["n_train" if part == "train" else "n_test"] == row["n_rows"] > 0
    assert training.read_registry(spark, work).count() == 1


def test_versions_of_files_with_one_name_differ():
    assert training.version_name("/a/reviews.1774000000.avro") != training.version_name("/b/reviews.1774000000.avro")


def test_hashed_terms(spark):
    rows = spark.createDataFrame([(1, ["love", "love", "great"]), (2, [])], "id int, tokens array<string>")
    found = {r.id: (r.buckets, r.counts) for r in model.hashed_term_counts(rows, "tokens").collect()}
    assert found == {1: ([186480, 261870], [2.0, 1.0]), 2: ([], [])}


def test_services_from_the_command_line(spark, data_root):
    """Crawl, archive and train in turn, each on what the one before wrote."""
    from ratewise.__main__ import main

    work = storage.work_dir(spark, "command-line")
    main(["crawl", "--tables", f"{data_root}/sf0.001", "--topic", f"{work}/topic"])
    main(["archive", "--topic", f"{work}/topic", "--work", f"{work}/a", "--root", f"{work}/archive"])
    main(["train", "--events", f"{work}/a/file_events", "--work", f"{work}/t", "--start-version", "7"])
    trained = spark.read.parquet(f"{work}/t/status").where("status = 'trained'").collect()
    assert min(r.version_no for r in trained) == 8
    assert sum(r.n_rows for r in trained) == spark.read.parquet(f"{work}/a/records").count() > 0
