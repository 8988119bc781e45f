"""Column expressions for the review message format.

A review travels as UTF-8 text: seven fields joined by a literal separator,
nothing escaped.  These helpers build the JVM-side expressions that encode and
decode that format, so decoding a topic never leaves whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The literal field separator of review messages, and the text a missing price
# is written as.
SEPARATOR = "[this_is_sep]"
NONE_TEXT = "None"

# An optional sign, digits, then optionally a point and more digits.  No
# spaces, exponents, inf or nan: Spark's own float parser accepts those, so
# every numeric field is checked against this first.
PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

_SPLIT_PATTERN = r"\Q" + SEPARATOR + r"\E"


def split_fields(text: Column) -> Column:
    """All fields of a message text, trailing empty fields included."""
    return F.split(text, _SPLIT_PATTERN, -1)


def field(fields: Column, n: int) -> Column:
    """The n-th (1-based) field, NULL when the message is shorter."""
    return F.get(fields, n - 1)


def is_plain_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(PLAIN_DECIMAL), F.lit(False))


def parse_plain_float(text: Column) -> Column:
    """A plain decimal as a 32-bit float; NULL when the text is not one."""
    return F.when(is_plain_decimal(text), text.try_cast("float"))


def truncate_plain_decimal(text: Column) -> Column:
    """A plain decimal truncated toward zero to a whole number (BIGINT).

    Taking the signed integer part of the text is exact, unlike a cast through
    double, and truncates toward zero by construction.
    """
    whole = F.regexp_extract(text, r"^[+-]?[0-9]+", 0)
    return F.when(is_plain_decimal(text), whole.try_cast("bigint"))


def price_digits(text: Column) -> Column:
    """Price text with every dollar sign and comma removed."""
    return F.translate(text, "$,", "")


def parse_price(text: Column) -> Column:
    """Price text to a float: ``None`` is NULL, else strip ``$`` and ``,``."""
    digits = price_digits(text)
    return F.when(text == F.lit(NONE_TEXT), F.lit(None).cast("float")).otherwise(
        parse_plain_float(digits)
    )


def price_is_valid(text: Column) -> Column:
    return (text == F.lit(NONE_TEXT)) | is_plain_decimal(price_digits(text))


def float_text(value: Column) -> Column:
    """A 32-bit float as its shortest decimal text with a fraction digit.

    Spark prints floats of 1e7 and above in scientific form (``1.0E10``); those
    go through an exact decimal and lose their trailing zeros, so every value
    prints as plain digits (``5.0``, ``34.99``, ``10000000000.0``).
    """
    plain = value.cast("string")
    expanded = F.regexp_replace(
        F.regexp_replace(
            value.cast("string").try_cast("decimal(38,12)").cast("string"),
            r"0+$",
            "",
        ),
        r"\.$",
        ".0",
    )
    return F.when(value.isNull(), F.lit(None)).when(
        plain.contains("E"), expanded
    ).otherwise(plain)


def utf8_text(value: Column) -> Column:
    """Binary message value as text; NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))
