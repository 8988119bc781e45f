"""Index repair, quarantine rescue and daily exports on made-up reviews."""

import datetime

import pytest
from pyspark.sql import functions as F

from ratewise.functions.codec import SEPARATOR
from ratewise.operators import messages, repair, split, training
from ratewise.schemas import MESSAGE_SCHEMA
from ratewise.streaming import rescue

NOW = 1775001600
SCHEMA = "title string, rating float, content string, category string, asin string, price float, crawled_timestamp long, file_path string"
LOST, REPEATED, FINE = (f"/reviews/archive/2026/3/{day}/reviews.{1772323200 + 86400 * day}.avro" for day in (1, 2, 3))


def reviews(spark, path, n=40):
    rows = [("t", float(i % 5 + 1), f"text {i // 2}", "c", "BX", None, None if path == REPEATED else NOW - i % 3, path) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def documents(docs):
    return sorted(map(str, docs.drop("segment", "prediction").collect()))


def test_version_names_as_a_column(spark):
    paths = [LOST, "/other/reviews.1772409600.avro", "/no/time.avro"]
    rows = spark.createDataFrame([(p,) for p in paths], "path string")
    assert [r[0] for r in rows.select(training.version_text(F.col("path"))).collect()] == [training.version_name(p) for p in paths]


def message(offset, *fields):
    return (None, bytearray(SEPARATOR.join(fields).encode()), "review_raw", 0, offset, datetime.datetime(2026, 3, 1))


@pytest.fixture(scope="module")
def log(spark):
    tail = ["c", "BX", "None", "1774000000.9"]
    rows = [
        message(0, "t", "5.0", "plain", *tail),
        message(1, "t", "4.5", "one", "two", "", *tail),
        message(2, "t", "x", "one", "two", *tail),
        message(3, "t", "4.0", "one", "two", "c", "BX", "cheap", "1774000000"),
        message(4, "t", "4.0", "short"),
        message(5, "", "1", "", "", "c", "BX", "$1,299.00", "1774000001"),
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_messages_are_read_from_both_ends(log):
    found = {r.offset: (r.reason, r.recovered, *r[4:]) for r in messages.recover_messages(log).collect()}
    nothing = (None,) * 7
    assert found == {
        1: ("field_count", True, "t", 4.5, f"one{SEPARATOR}two{SEPARATOR}", "c", "BX", None, 1774000000),
        2: ("field_count", False, *nothing),
        3: ("field_count", False, *nothing),
        4: ("field_count", False, *nothing),
        5: ("field_count", True, "", 1.0, SEPARATOR, "c", "BX", 1299.0, 1774000001),
    }
