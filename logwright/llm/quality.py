"""Score document quality by distance from per-language reference distributions.

Each text is summarized by two histograms: character classes and counts of the language's most
common words. Each is compared with the language's reference using Jensen-Shannon distance. Scoring
uses only row-level Spark SQL expressions, so it needs no shuffle of the text and no Python UDFs.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    first,
    get,
    least,
    length,
    lit,
    log2,
    median,
    regexp_replace,
    replace,
    rint,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from logwright.llm.corpus import (
    SPACE,
    WORD,
    with_optimizer_barrier,
    doc_id,
    pack_row,
    index_range,
    text_or_empty,
)
from logwright.llm.skew import join_lookup
from logwright.operators.ranking import top_per_group

# Character classes. Two more are counted separately: lowercase/caseless letters and plain spaces.
_CHAR_CLASSES = {
    "breaks": r"[\x09-\x0D]+",
    "capitals": r"[\p{Lu}\p{Lt}]+",
    "digits": r"\p{N}+",
    "punctuation": r"[\p{P}&&[^#*%&!?]]+",
    "exclamations": r"[!?]+",
    "symbols": r"[#*$%&|<>]+",
    "others": r"[^\p{L}\p{M}]+",
}
_HISTOGRAM_BINS = ("plain_letters", "spaces", *_CHAR_CLASSES)

_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality filter.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated five-word windows. It also fails if either
    distance exceeds its maximum after allowing for sampling noise. The character distance check
    requires at least ``char_guard`` characters, and the word check at least ``word_guard`` words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    common_words: int = 24
    max_char_distance: float = 0.17
    max_word_distance: float = 0.25
    char_guard: int = 80
    word_guard: int = 50


def score_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    reference_docs: DataFrame | None = None,
) -> DataFrame:
    """Return each document's counts, both distances, and the ``base_failed`` and ``kept`` flags.

    References are built per ``lang`` from ``reference_docs``, which defaults to ``docs``. Texts
    with a null ``lang`` could be in any language, so they share a character reference but have no
    word reference. A distance is null, and passes its check, if the text is empty or has no
    reference. Null text is treated as empty and fails the base rules. Rows are scored
    independently, so null and duplicate ids do not affect the result.
    """
    return _apply_quality_rules(docs, rules, reference_docs).drop("row")


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    reference_docs: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` marks as ``kept``."""
    return (
        _apply_quality_rules(docs, rules, reference_docs).filter("kept").select("row.*")
    )


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build reference character and word distributions for each ``lang``.

    ``usual_chars`` holds each character class's median proportion across documents, which is robust
    to outliers. Proportions are rounded first to bound the median's aggregation state. ``common``
    holds the most frequent alphabetic words, and ``usual_words`` holds their counts followed by the
    total count of all other words.
    """
    texts = docs.select(_language_column(), text_or_empty())
    histograms = _with_char_histogram(texts).filter(
        col("n_chars") >= max(rules.char_guard, 1)
    )
    medians = (
        median(rint(col(name) / col("n_chars") * 10_000)) for name in _HISTOGRAM_BINS
    )
    char_refs = histograms.groupBy("lang").agg(array(*medians).alias("usual_chars"))

    words = texts.filter("lang IS NOT NULL").select(
        "lang", explode(_split_words()).alias("word")
    )
    word_counts = words.groupBy("lang", "word").count()
    # Also count each word under a null key, which holds the language's total and ranks first.
    with_total = word_counts.select(
        "lang", "count", explode(array("word", lit(None))).alias("word")
    )
    eligible = with_total.filter(
        col("word").isNull() | col("word").rlike(r"^[\p{L}\p{M}]+\z")
    )
    counts = eligible.groupBy("lang", "word").agg(F.sum("count").alias("uses"))
    top_words = top_per_group(
        counts, ["lang"], [desc("uses"), "word"], rules.common_words + 1
    )
    sorted_words = sort_array(collect_list(struct("rank_no", "word", "uses")))
    word_refs = top_words.groupBy("lang").agg(sorted_words.alias("ranked"))

    grouped = char_refs.unionByName(word_refs, allowMissingColumns=True).groupBy("lang")
    merged = grouped.agg(
        *(first(name, True).alias(name) for name in ("usual_chars", "ranked"))
    )
    common = F.slice("ranked", 2, rules.common_words)
    word_histogram = _append_remainder(common["uses"], col("ranked")[0]["uses"])
    return merged.select(
        "lang",
        "usual_chars",
        common["word"].alias("common"),
        word_histogram.alias("usual_words"),
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance in [0, 1] between two count arrays, or null if either is all zeros."""

    def normalize(counts):
        totals = array_repeat(_array_sum(counts), size(counts))
        return zip_with(counts, totals, lambda count, total: try_divide(count, total))

    def kl_term(p, q):
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        normalize(left), normalize(right), lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return sqrt(F.abs(_array_sum(terms)) / 2)


def _language_column() -> Column:
    return col("lang").cast("string").alias("lang")


def _split_words() -> Column:
    return array_remove(split("text", SPACE), "")


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0.0), lambda total, count: total + count)


def _append_remainder(counts: Column, total: Column) -> Column:
    return concat(counts.cast("array<double>"), array(total - _array_sum(counts)))


def _with_char_histogram(texts: DataFrame) -> DataFrame:
    """Add ``n_chars`` and a count column for each bin in ``_HISTOGRAM_BINS``.

    Classes are stripped in turn, starting with a-z and spaces, so most regexes scan little text.
    """
    df = with_optimizer_barrier(texts, no_a_to_z=regexp_replace("text", "[a-z]+", ""))
    df = df.withColumn("after_spaces", replace("no_a_to_z", lit(" ")))
    counts = {"spaces": length("no_a_to_z") - length("after_spaces")}
    prev_col = "after_spaces"
    for name, pattern in _CHAR_CLASSES.items():
        df = df.withColumn(f"after_{name}", regexp_replace(prev_col, pattern, ""))
        counts[name], prev_col = (
            length(prev_col) - length(f"after_{name}"),
            f"after_{name}",
        )
    df = with_optimizer_barrier(df, n_chars=length("text"), **counts)
    return df.withColumn("plain_letters", col("n_chars") - sum(map(col, counts)))


def _with_common_word_counts(df: DataFrame) -> DataFrame:
    """Add ``uses``, each ``common`` word's count, via two binary searches of sorted ``hashes``."""
    df = with_optimizer_barrier(df, in_order=sort_array("hashes"))
    exponents = sequence(log2(col("n_words") + 1).cast("int"), lit(0))
    df = with_optimizer_barrier(
        df, strides=transform(exponents, lambda bit: (2**bit).cast("int"))
    )

    def binary_search(predicate):
        def advance(count, stride):
            candidate = count + stride
            return when(predicate(get("in_order", candidate - 1)), candidate).otherwise(
                count
            )

        return aggregate("strides", lit(0), advance)

    def count_occurrences(word_hash):
        return binary_search(lambda x: x <= word_hash) - binary_search(
            lambda x: x < word_hash
        )

    return with_optimizer_barrier(df, uses=transform("common", count_occurrences))


def _with_repeat_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` by comparing 64-bit digests of sliding windows over ``hashes``.

    Windows are sorted only for the few texts that contain a duplicate window.
    """
    windows = col("windows")
    starts = col("starts")

    def hash_window(start):
        return xxhash64(
            *(col("hashes")[start + offset] for offset in range(_REPEAT_WINDOW))
        )

    def with_position(digest, start):
        return struct(digest.alias("digest"), start.alias("start"))

    def is_duplicate(window, index):
        prev_digest, next_digest = (
            get(windows, index + offset)["digest"] for offset in (-1, 1)
        )
        return (window["digest"] == prev_digest) | (window["digest"] == next_digest)

    def count_newly_covered(start, index):
        return least(start - get(starts, index - 1), lit(_REPEAT_WINDOW))

    digests = transform(index_range(col("n_words") - _REPEAT_WINDOW + 1), hash_window)
    df = with_optimizer_barrier(df, digests=digests)
    has_repeats = size(array_distinct("digests")) < size("digests")
    sorted_windows = sort_array(transform("digests", with_position))
    df = with_optimizer_barrier(
        df, windows=when(has_repeats, sorted_windows).otherwise(array())
    )
    df = with_optimizer_barrier(
        df, starts=sort_array(F.filter(windows, is_duplicate)["start"])
    )
    return with_optimizer_barrier(
        df, n_repeat_words=_array_sum(transform(starts, count_newly_covered))
    )


def _exceeds_distance_threshold(
    distance_col: str, threshold: float, count_col: str, min_count: int, bins: int
) -> Column:
    """Flag distances above the threshold, allowing for sampling noise.

    A sample of size n from the reference has a divergence of about (bins - 1) / (8 * ln(2) * n).
    """
    sampling_noise = try_divide(lit((bins - 1) / (8 * math.log(2))), count_col)
    exceeds = col(distance_col) ** 2 > threshold**2 + sampling_noise
    return coalesce((col(count_col) >= min_count) & exceeds, lit(False))


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, reference_docs: DataFrame | None
) -> DataFrame:
    references = build_language_references(
        docs if reference_docs is None else reference_docs, rules
    )
    references = references.withColumn(
        "common", transform("common", lambda w: xxhash64(w))
    )
    df = docs.select(pack_row(), doc_id(), _language_column(), text_or_empty())
    df = _with_char_histogram(join_lookup(df, references, "lang", ["doc_id", "text"]))
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD))
    df = with_optimizer_barrier(df, words=_split_words(), lines=lines)
    hashes = transform("words", lambda word: xxhash64(word))
    df = with_optimizer_barrier(df, hashes=hashes, n_words=size("words"))
    df = _with_common_word_counts(_with_repeat_word_count(df))
    word_histogram = _append_remainder(col("uses"), col("n_words"))
    df = with_optimizer_barrier(
        df,
        char_distance=jensen_shannon_distance(
            array(*_HISTOGRAM_BINS), col("usual_chars")
        ),
        word_distance=jensen_shannon_distance(word_histogram, col("usual_words")),
    )

    n_words = col("n_words").cast("long")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_char_outlier = _exceeds_distance_threshold(
        "char_distance",
        rules.max_char_distance,
        "n_chars",
        rules.char_guard,
        len(_HISTOGRAM_BINS),
    )
    word_bins = rules.common_words + 1
    is_word_outlier = _exceeds_distance_threshold(
        "word_distance", rules.max_word_distance, "n_words", rules.word_guard, word_bins
    )
    counts = {
        "n_words": n_words,
        "word_chars": col("n_chars") - col("spaces") - col("breaks"),
        "n_symbols": col("symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("n_repeat_words"),
    }
    return df.select(
        "row",
        "doc_id",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        base_failed.alias("base_failed"),
        (~(base_failed | is_char_outlier | is_word_outlier)).alias("kept"),
        "char_distance",
        "word_distance",
    )
