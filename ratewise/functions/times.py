"""Column expressions for crawl times and archive batch dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search documents carry crawl times in this form: 2023-02-01T00:00:00.000+0000.
DOCUMENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"
# Daily index names carry the batch date in this form: 02-01-2023.
INDEX_DATE_FORMAT = "MM-dd-yyyy"
TRAIN_INDEX_PREFIX = "train_data."
PREDICT_INDEX_PREFIX = "predict_data."


def document_time(epoch_seconds: Column) -> Column:
    """Epoch seconds as document time text, in the session time zone."""
    return F.date_format(F.timestamp_seconds(epoch_seconds), DOCUMENT_TIME_FORMAT)


def file_name(path: Column) -> Column:
    """The last segment of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_epoch(path: Column) -> Column:
    """First run of ten digits in the file name, as epoch seconds; else NULL."""
    digits = F.regexp_extract(file_name(path), r"[0-9]{10}", 0)
    return F.when(digits != F.lit(""), digits.cast("bigint"))


def batch_date(path: Column) -> Column:
    """The MM-dd-yyyy date of the epoch in a file name."""
    return F.date_format(F.timestamp_seconds(file_epoch(path)), INDEX_DATE_FORMAT)


def train_index(path: Column) -> Column:
    return F.concat(F.lit(TRAIN_INDEX_PREFIX), batch_date(path))


def predict_index(path: Column) -> Column:
    return F.concat(F.lit(PREDICT_INDEX_PREFIX), batch_date(path))
