"""Encoding reviews as topic messages and decoding them back into records.

Every operator is a projection or filter over a message DataFrame, so the same
code serves a batch over a stored topic and a micro-batch of a stream.
Decoding is all native: UTF-8 validation, a literal split, pattern checks and
casts, inside one codegen stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import codec
from ratewise.schemas import REVIEW_FIELDS, REVIEW_TOPIC

# Quarantine reasons, in the order they are tested.
REASONS = ("encoding", "field_count", "rating", "price", "time")


def encode_review_messages(reviews: DataFrame, now: int, topic: str | None = None) -> DataFrame:
    """One keyless message per review row, repeats included.

    The value is title, rating, content, category, asin, price and ``now``
    joined by the literal separator, with nothing escaped; a NULL price is
    written ``None``.  ``price`` may be a float column or already price text
    (``price_text``), as the crawler has it.
    """
    if "price_text" in reviews.columns:
        price = F.coalesce(F.col("price_text"), F.lit(codec.NONE_TEXT))
    else:
        price = F.coalesce(codec.float_text(F.col("price")), F.lit(codec.NONE_TEXT))
    text = F.concat_ws(
        codec.SEPARATOR,
        F.col("title"),
        codec.float_text(F.col("rating")),
        F.col("content"),
        F.col("category"),
        F.col("asin"),
        price,
        F.lit(str(int(now))),
    )
    out = reviews.select(
        F.lit(None).cast("binary").alias("key"), F.encode(text, "UTF-8").alias("value")
    )
    if topic is not None:
        out = out.withColumn("topic", F.lit(topic))
    return out


def _with_fields(messages: DataFrame) -> DataFrame:
    text = codec.utf8_text(F.col("value"))
    return messages.withColumn("_text", text).withColumn(
        "_fields", codec.split_fields(F.col("_text"))
    )


def _reason(fields: Column, text: Column) -> Column:
    n = F.size(fields)
    f2, f6, f7 = codec.field(fields, 2), codec.field(fields, 6), codec.field(fields, 7)
    return (
        F.when(text.isNull(), F.lit("encoding"))
        .when(~n.isin(6, 7), F.lit("field_count"))
        .when(~codec.is_plain_decimal(f2), F.lit("rating"))
        .when(~codec.price_is_valid(f6), F.lit("price"))
        .when((n == 7) & ~codec.is_plain_decimal(f7), F.lit("time"))
    )


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Every message with ``reason``: NULL when it decodes, else why not.

    Reasons, first that applies: ``encoding`` (not UTF-8), ``field_count``
    (not 6 or 7 fields), ``rating``, ``price``, ``time`` (not a plain
    decimal).  Accepted and rejected rows together are the input.
    """
    df = _with_fields(messages)
    return df.withColumn("reason", _reason(F.col("_fields"), F.col("_text"))).drop(
        "_text", "_fields"
    )


def accepted(messages_with_reason: DataFrame) -> DataFrame:
    return messages_with_reason.filter(F.col("reason").isNull())


def rejected(messages_with_reason: DataFrame) -> DataFrame:
    return messages_with_reason.filter(F.col("reason").isNotNull())


def crawl_time(fields: Column, now: int) -> Column:
    """Field 7 truncated to whole seconds; ``now`` for a six-field message."""
    return F.when(F.size(fields) == 6, F.lit(int(now)).cast("bigint")).otherwise(
        codec.truncate_plain_decimal(codec.field(fields, 7))
    )


def decode_review_messages(messages: DataFrame, now: int, keep=("partition", "offset")) -> DataFrame:
    """Typed review records of the messages that decode, one per message.

    Rejected messages give no row; use ``decode_with_reasons`` to keep them.
    """
    return decode_with_reasons(messages, now, keep).filter(F.col("reason").isNull()).drop(
        "reason"
    )


def decode_with_reasons(messages: DataFrame, now: int, keep=("partition", "offset")) -> DataFrame:
    """Every message with its reason and, when accepted, its typed fields."""
    df = _with_fields(messages)
    fields, ok = F.col("_fields"), None
    reason = _reason(fields, F.col("_text"))
    df = df.withColumn("reason", reason)
    ok = F.col("reason").isNull()

    def typed(expr: Column, name: str) -> Column:
        return F.when(ok, expr).alias(name)

    return df.select(
        *[F.col(c) for c in keep],
        F.col("reason"),
        typed(codec.field(fields, 1), "title"),
        typed(codec.parse_plain_float(codec.field(fields, 2)), "rating"),
        typed(codec.field(fields, 3), "content"),
        typed(codec.field(fields, 4), "category"),
        typed(codec.field(fields, 5), "asin"),
        typed(codec.parse_price(codec.field(fields, 6)), "price"),
        typed(crawl_time(fields, now), "crawled_timestamp"),
    )


def recover_messages(messages: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Every rejected message, read from both ends where its body held the separator.

    With more than seven fields the first two and the last four are taken as
    they stand, and all between is the body, joined by the separator again.
    ``recovered`` says whether rating, price and time are then valid; the
    record's fields are NULL otherwise.  ``reason`` is the one it was rejected for.
    """
    df = _with_fields(messages)
    fields, n = F.col("_fields"), F.size("_fields")
    df = rejected(df.withColumn("reason", _reason(fields, F.col("_text"))))
    from_end = lambda k: F.get(fields, n - k)
    rating, price, time = codec.field(fields, 2), from_end(2), from_end(1)
    valid = codec.is_plain_decimal(rating) & codec.price_is_valid(price) & codec.is_plain_decimal(time)
    crawled = codec.truncate_plain_decimal(time)
    recovered = F.coalesce((F.col("reason") == "field_count") & (n > 7) & valid & crawled.isNotNull(), F.lit(False))
    # A slice must not have a negative length, whichever branch is taken.
    body = F.array_join(F.slice(fields, 3, F.greatest(n - 6, F.lit(0))), codec.SEPARATOR)
    record = {
        "title": codec.field(fields, 1),
        "rating": codec.parse_plain_float(rating),
        "content": body,
        "category": from_end(4),
        "asin": from_end(3),
        "price": codec.parse_price(price),
        "crawled_timestamp": crawled,
    }
    return df.withColumn("recovered", recovered).select(
        *keep, "reason", "recovered", *[F.when(F.col("recovered"), value).alias(name) for name, value in record.items()]
    )


def normalize_prices(messages: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Field 6 of UTF-8 messages with six or more fields, parsed as a price."""
    df = _with_fields(messages).filter(
        F.col("_text").isNotNull() & (F.size("_fields") >= 6)
    )
    text = codec.field(F.col("_fields"), 6)
    return df.select(
        *[F.col(c) for c in keep],
        text.alias("price_text"),
        codec.parse_price(text).alias("price"),
        codec.price_is_valid(text).alias("valid"),
    )


def fill_crawl_times(messages: DataFrame, now: int, keep=("partition", "offset")) -> DataFrame:
    """Crawl time of UTF-8 messages with six or more fields, ``now`` if absent."""
    df = _with_fields(messages).filter(
        F.col("_text").isNotNull() & (F.size("_fields") >= 6)
    )
    t = crawl_time(F.col("_fields"), now)
    return df.select(*[F.col(c) for c in keep], t.alias("crawled_timestamp"), t.isNotNull().alias("valid"))


def quarantine_reason_counts(messages: DataFrame) -> DataFrame:
    """Messages and distinct values per reason, ``accepted`` for no reason."""
    q = quarantine_bad_messages(messages)
    return q.groupBy(F.coalesce(F.col("reason"), F.lit("accepted")).alias("reason")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct(F.col("value")).alias("n_values"),
    )


def review_records(decoded: DataFrame) -> DataFrame:
    """Just the seven record fields, in record order."""
    return decoded.select(*REVIEW_FIELDS)


__all__ = [
    "REASONS",
    "REVIEW_TOPIC",
    "accepted",
    "decode_review_messages",
    "decode_with_reasons",
    "encode_review_messages",
    "fill_crawl_times",
    "normalize_prices",
    "quarantine_bad_messages",
    "quarantine_reason_counts",
    "recover_messages",
    "rejected",
    "review_records",
]
