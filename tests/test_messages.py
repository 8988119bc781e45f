"""Review messages: encoding, decoding and quarantine."""

from pyspark.sql import functions as F

from ratewise.functions.codec import SEPARATOR
from ratewise.operators import messages

NOW = 1_700_000_000


def _topic(spark, texts):
    rows = [(None if t is None else t.encode("utf-8") if isinstance(t, str) else t, 0, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "value binary, partition int, offset bigint")


def test_round_trip(spark):
    reviews = spark.createDataFrame(
        [("Nice", 4.0, "Works well", "Phones", "B01", 1299.5), ("Meh", 2.0, "", "Phones", "B02", None)],
        "title string, rating float, content string, category string, asin string, price float",
    )
    encoded = messages.encode_review_messages(reviews, NOW).withColumn("partition", F.lit(0)).withColumn(
        "offset", F.monotonically_increasing_id()
    )
    decoded = messages.decode_review_messages(encoded, NOW).collect()
    got = sorted((r["title"], r["rating"], r["content"], r["price"], r["crawled_timestamp"]) for r in decoded)
    assert got == [("Meh", 2.0, "", None, NOW), ("Nice", 4.0, "Works well", 1299.5, NOW)]


def test_each_bad_message_gets_one_reason(spark):
    s = SEPARATOR
    texts = [
        f"T{s}5.0{s}body{s}cat{s}A1{s}$1,299.00{s}1600000000",  # good
        f"T{s}5.0{s}body{s}cat{s}A1{s}None",  # good: six fields, no time
        f"T{s}five{s}body{s}cat{s}A1{s}None{s}1600000000",  # rating
        f"T{s}5.0{s}body{s}cat{s}A1{s}cheap{s}1600000000",  # price
        f"T{s}5.0{s}body{s}cat{s}A1",  # field_count
        f"T{s}5.0{s}body{s}cat{s}A1{s}None{s}soon",  # time
        b"\xff\xfe",  # encoding (made-up invalid UTF-8)
    ]
    checked = messages.quarantine_bad_messages(_topic(spark, texts)).orderBy("offset").collect()
    assert [r["reason"] for r in checked] == [None, None, "rating", "price", "field_count", "time", "encoding"]
