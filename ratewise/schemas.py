"""Record schemas and names shared by the jobs."""

from __future__ import annotations

import json

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Topic that carries harvested reviews, and topic that announces archive files.
REVIEW_TOPIC = "review_raw"
FILE_EVENT_TOPIC = "archive_files"

# Avro is built in, but only reachable by its class name.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# One review as archived: only price may be NULL.
REVIEW_FIELDS = ("title", "rating", "content", "category", "asin", "price", "crawled_timestamp")
REVIEW_SCHEMA = StructType(
    [
        StructField("title", StringType(), False),
        StructField("rating", FloatType(), False),
        StructField("content", StringType(), False),
        StructField("category", StringType(), False),
        StructField("asin", StringType(), False),
        StructField("price", FloatType(), True),
        StructField("crawled_timestamp", LongType(), False),
    ]
)

# The same record as an Avro schema, for the archive writer.
REVIEW_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "ReviewRecord",
        "namespace": "ratewise",
        "fields": [
            {"name": "title", "type": "string"},
            {"name": "rating", "type": "float"},
            {"name": "content", "type": "string"},
            {"name": "category", "type": "string"},
            {"name": "asin", "type": "string"},
            {"name": "price", "type": ["null", "float"], "default": None},
            {"name": "crawled_timestamp", "type": "long"},
        ],
    }
)

# Archive files read with a lenient schema: older files lack the crawl time.
ARCHIVE_READ_SCHEMA = StructType(
    [StructField(f.name, f.dataType, True) for f in REVIEW_SCHEMA.fields]
)

# A stored message of a topic, as a broker returns it.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
    ]
)

BODY_SPAN = StructType(
    [StructField("has_class", BooleanType(), True), StructField("text", StringType(), True)]
)
REVIEW_BLOCK = StructType(
    [
        StructField("title_a", StringType(), True),
        StructField("title_span", StringType(), True),
        StructField("rating_i", StringType(), True),
        StructField("rating_cmps", StringType(), True),
        StructField("body_spans", ArrayType(BODY_SPAN), True),
    ]
)
LISTING_BLOCK = StructType(
    [StructField("asin", StringType(), True), StructField("price_text", StringType(), True)]
)
