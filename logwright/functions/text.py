"""String expressions for log lines and request paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    decode,
    lit,
    octet_length,
    regexp_replace,
    substring,
    substring_index,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"

_ID_SEGMENT = r"(?<![^/])(?:[0-9]+|[0-9a-f]{16,})(?![^/])"


def byte_slice(
    text: Column | str, position: Column | int, length: Column | int
) -> Column:
    """Slice by byte position. Matches ``substring`` for ASCII, but avoids scanning the string."""
    column = col(text) if isinstance(text, str) else text
    return substring(column.cast("binary"), position, length).cast("string")


def is_ascii(text: Column) -> Column:
    """Check for pure ASCII using a bulk Latin-1 decode, which expands non-ASCII bytes to two."""
    return octet_length(decode(text.cast("binary"), "ISO-8859-1")) == octet_length(text)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, treating null as an empty string."""
    non_null = coalesce(text, lit(""))
    first_byte = byte_slice(non_null, 1, 1)
    last_byte = byte_slice(non_null, -1, 1)
    is_trimmed = first_byte.between("!", "~") & last_byte.between("!", "~")
    return when(is_trimmed, non_null).otherwise(btrim(non_null, lit(WHITE_SPACE)))


def extract_endpoint(target: Column | str) -> Column:
    """Remove the query string from a request target."""
    return substring_index(target, "?", 1)


def normalize_route(endpoint: Column | str) -> Column:
    """Replace each numeric or long hexadecimal path segment with ``:id``."""
    return regexp_replace(endpoint, _ID_SEGMENT, ":id")
