"""Cluster rejected lines into recurring templates to detect new formats and unexpected content.

First, known variable fields are masked, reducing most lines to a few distinct patterns. Patterns
with the same punctuation are then grouped, and token positions with many distinct words become
wildcards. Both steps are aggregations, so no pairwise comparison of lines is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    count_distinct,
    expr,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    when,
    xxhash64,
)

from logwright.functions.text import strip
from logwright.operators.hot_groups import salted_join
from logwright.operators.parsing import dead_letter_text
from logwright.workspace import materialize

WILDCARD = "<*>"

# (pattern, placeholder) pairs for the variable parts of a line, applied in order.
_MASKS = (
    (r"(?U)\s\s+|[^\S ]", " "),
    (
        r"\b\d\d?/\p{L}{3}/\d{4}:\d\d?:\d\d?:\d\d?|\b\d{4}-\d\d-\d\d[T ]\d\d:\d\d:[\d.]+",
        "<time>",
    ),
    (r"(?<=<time>) ?(?:Z|[+-]\d\d:?\d\d)", " <zone>"),
    (r'(?<= )"(?![A-Z]+ )[^"]*+"', "<quoted>"),
    (r'https?://[^ "]*+', "<url>"),
    (r'(?<![^ "])/[^ "]*+', "<path>"),
    (r"\b\d{1,3}(?:\.\d{1,3}){3}|\b(?:[0-9a-f]{0,4}:){3,7}[0-9a-f]{1,4}\b", "<ip>"),
    (r"\b[0-9a-f]{16,}+\b|\d++(?:\.\d++)?", "<n>"),
)
_TOKEN = r"<[a-z]+>|\p{L}+|[^\p{L}<]+|<"
_WORD = r"\A\p{L}"
_WILDCARD_RUN = r"<\*>(?:[-_. ]<\*>)++"


def _mask_variables(line: Column) -> Column:
    """Replace timestamps, addresses, paths, quoted strings and numbers with placeholders."""
    masked = line
    for pattern, placeholder in _MASKS:
        masked = regexp_replace(masked, pattern, placeholder)
    return masked


def mine_line_templates(
    rejected: DataFrame, dead_letters: DataFrame, min_variants: int = 3
) -> DataFrame:
    """Extract templates from newly rejected lines and stored dead letters, with counts and dates.

    A token position becomes a wildcard if it has at least ``min_variants`` distinct words. A
    template with many lines and a recent ``first_seen`` indicates a format change.
    """
    lines = rejected.selectExpr(
        "raw_line", "log_date", "1 AS rejected_lines", "0 AS stored_lines"
    )
    lines = lines.union(
        dead_letters.selectExpr("raw_line", "log_date", "0", "1")
    ).withColumns(
        {
            "template": translate(
                make_valid_utf8(strip("raw_line")), "123456789", "0" * 9
            ),
            "first_seen": col("log_date"),
            "last_seen": col("log_date"),
            "example": dead_letter_text(),
        }
    )
    # Pre-aggregate lines that differ only in their digits, so masking runs once per group.
    masked = _aggregate_by_template(
        _aggregate_by_template(lines).withColumn(
            "template", _mask_variables(col("template"))
        )
    )
    tokenized = masked.withColumn(
        "pieces", regexp_extract_all("template", lit(_TOKEN), 0)
    )
    signature = transform(
        "pieces", lambda token: when(token.rlike(_WORD), "a").otherwise(token)
    )
    patterns = materialize(tokenized.withColumn("skeleton", xxhash64(signature)))

    words = patterns.select("skeleton", posexplode("pieces")).filter(
        col("col").rlike(_WORD)
    )
    wildcard_positions = (
        words.groupBy("skeleton", "pos")
        .agg(count_distinct("col").alias("variants"))
        .filter(col("variants") >= min_variants)
        .groupBy("skeleton")
        .agg(collect_list("pos").alias("varying"))
    )
    template_tokens = transform(
        "pieces",
        lambda token, i: when(array_contains("varying", i), WILDCARD).otherwise(token),
    )
    template = regexp_replace(array_join(template_tokens, ""), _WILDCARD_RUN, WILDCARD)
    joined = salted_join(
        patterns, wildcard_positions, ["skeleton"], "left", patterns.count()
    )
    return _aggregate_by_template(joined.withColumn("template", template))


def _aggregate_by_template(df: DataFrame) -> DataFrame:
    return df.groupBy("template").agg(
        expr("sum(rejected_lines) AS rejected_lines"),
        expr("sum(stored_lines) AS stored_lines"),
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
        expr("min(example) AS example"),
    )
