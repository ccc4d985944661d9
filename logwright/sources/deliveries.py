"""Validate and split delivered log files, each with an object key, delivery time and binary body."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    unhex,
    when,
)

from logwright.functions.text import BYTE_ORDER_MARK, byte_slice

# Rejection reasons for a delivery, in the order they are checked.
BAD_KEY = "bad_key"
EMPTY = "empty"
BAD_ENCODING = "bad_encoding"

_VALID_KEY_PATTERN = (
    r"\Araw-logs/year=(?!0000)([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/[^/]+\.log\z"
)


def key_date() -> Column:
    """Extract the date from ``object_key``, or return null if the key is malformed."""
    key = col("object_key")
    date_text = regexp_replace(key, _VALID_KEY_PATTERN, "$1-$2-$3")
    return when(key.rlike(_VALID_KEY_PATTERN), date_text.try_cast("date"))


def is_utf8() -> Column:
    """Return whether ``body`` is valid UTF-8, or null if ``body`` is null."""
    return is_valid_utf8(col("body").cast("string"))


def defect() -> Column:
    """Return the rejection reason for a delivery, or null if it is valid."""
    return (
        when(key_date().isNull(), BAD_KEY)
        .when(coalesce(octet_length("body"), lit(0)) == 0, EMPTY)
        .when(~is_utf8(), BAD_ENCODING)
    )


def content_digest() -> Column:
    """Return the SHA-256 digest of ``body``, used in its place in shuffles and persisted state."""
    return unhex(sha2("body", 256))


def body_lines() -> Column:
    """Split a UTF-8 ``body`` into lines, stripping any leading byte-order mark and line endings."""
    text = col("body").cast("string")
    without_bom = byte_slice(
        "body", len(BYTE_ORDER_MARK.encode()) + 1, octet_length("body")
    )
    content = when(text.startswith(BYTE_ORDER_MARK), without_bom).otherwise(text)
    return regexp_extract_all(content, lit(r"(?!\z)([^\r\n]*)(?:\r\n|\r|\n|\z)"))


def split_files(deliveries: DataFrame) -> DataFrame:
    """Explode each valid UTF-8 delivery into one numbered row per line."""
    utf8_df = deliveries.filter(is_utf8()).withColumn("log_date", key_date())
    lines = utf8_df.select("file_id", "log_date", posexplode(body_lines()))
    return lines.selectExpr(
        "file_id", "pos + 1L AS line_no", "log_date", "col AS raw_line"
    )


def undecodable_files(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that ``split_files`` skips because they are not valid UTF-8."""
    return deliveries.filter(~is_utf8()).drop("body")
