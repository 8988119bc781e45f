"""Tokens, stop words and stems."""

import pyarrow as pa
from pyspark.sql import functions as F

from ratewise.functions import stemmer, text
from ratewise.operators import prepare


def _tokens(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "content string")
    return [r[0] for r in df.select(fn(F.col("content"))).collect()]


def test_word_tokens_keep_letter_words_in_order(spark):
    got = _tokens(
        spark,
        ["I don't LOVE it, I love it!", None, "", "well-made mp3 and/or café...", "Great. Great.. great"],
        text.word_tokens,
    )
    assert got[0] == ["i", "do", "love", "it", "i", "love", "it"]
    assert got[1] == []
    assert got[2] == []
    assert got[3] == ["café"]
    assert got[4] == ["great", "great", "great"]


def test_stop_words_removed_keeping_repeats(spark):
    got = _tokens(spark, ["The battery is not great, the great battery"], lambda c: text.without_stop_words(text.word_tokens(c)))
    assert got == [["battery", "great", "great", "battery"]]


def test_porter2_stems():
    # Published Porter2 examples.
    pairs = {
        "caresses": "caress",
        "ponies": "poni",
        "ties": "tie",
        "cats": "cat",
        "feed": "feed",
        "agreed": "agre",
        "plastered": "plaster",
        "motoring": "motor",
        "sing": "sing",
        "hopping": "hop",
        "hoping": "hope",
        "generously": "generous",
        "relational": "relat",
        "consign": "consign",
        "consigned": "consign",
        "consolation": "consol",
        "knightly": "knight",
        "skies": "sky",
        "news": "news",
        "dying": "die",
        "battery": "batteri",
        "happily": "happili",
    }
    assert {w: stemmer.stem(w) for w in pairs} == pairs


def test_prepared_tokens_and_labels(spark):
    df = spark.createDataFrame(
        [("Loved the batteries", 4.7), (None, 1.0), ("", None)], "content string, rating float"
    )
    rows = prepare.preprocess_reviews(df).select("process", "rating").collect()
    assert rows[0]["process"] == ["love", "batteri"]
    assert rows[0]["rating"] == 4
    assert rows[1]["process"] == []
    assert rows[2]["rating"] is None


def test_each_distinct_token_of_a_batch_is_stemmed_once(monkeypatch):
    asked = []
    monkeypatch.setattr(prepare, "stem", lambda token: asked.append(token) or token[:3])
    lists = pa.array([["dropped"], ["loved", "lamp", "loved"], None, [], ["lamp"]])[1:]
    assert prepare.stem_token_arrays.func(lists).to_pylist() == [["lov", "lam", "lov"], [], [], ["lam"]]
    assert sorted(asked) == ["lamp", "loved"]
