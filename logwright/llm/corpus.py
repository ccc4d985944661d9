"""Column expressions for documents, shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline_outer,
    lit,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    struct,
    trim,
    when,
    xxhash64,
)

# Words are separated by ASCII whitespace. Java matches a list of characters faster than a range.
SPACE = r"[ \t\n\x0B\f\r]"
WORD = r"[^ \t\n\x0B\f\r]+"


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes. Python's ``bytes.split`` yields exactly its words."""
    return text_or_empty().cast("binary").alias("text")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, rf"[\t\n\x0B\f\r]{SPACE}*| {SPACE}+", " "))


def hash_to_uniform(*seeds: Column) -> Column:
    """Hash the seeds to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / 2**53


def identity() -> Column:
    """Return a non-null join key that distinguishes documents even if they have duplicate ids.

    The key sorts by id, nulls last, and then by a hash of the text. Rows share a key only if both
    their id and text match.
    """
    return struct(
        doc_id().isNull().alias("unnamed"),
        coalesce(doc_id(), lit(0)).alias("id"),
        xxhash64(col("text").cast("string")).alias("digest"),
    ).alias("identity")


def pack_row() -> Column:
    """Pack all input columns into a struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def with_optimizer_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a generator, which Catalyst does not optimize across.

    Otherwise Catalyst may inline the expressions into a downstream filter, or into a lambda that
    re-evaluates them for each array element. An outer generator is used because Catalyst infers
    exactly that kind of filter from an inner one.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    computed = rows.select("*", array(fields).alias("computed"))
    return computed.select("*", inline_outer("computed")).drop("computed")


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
