"""Deduplicate runs of lines across the corpus using winnowing, keeping the first occurrence.

Winnowing is from Schleimer, Wilkerson and Aiken (2003). Each n-gram of ``gram`` lines is hashed,
and the minimum hash in each window of ``min_lines`` lines becomes a fingerprint. Identical windows
select the same fingerprint, so no duplicate of that length is missed. A shorter run with many words
must contain a long line, so each long line is also a fingerprint, and windows containing one need
no other. Positions that share a fingerprint are extended in both directions, and those that still
match are compared with their earliest occurrence. This takes one min aggregation per run and avoids
comparing its occurrences pairwise.
"""

from functools import partial
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    flatten,
    get,
    greatest,
    inline,
    lit,
    nvl2,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from logwright.llm.corpus import (
    WORD,
    with_optimizer_barrier,
    doc_id,
    identity,
    pack_row,
    index_range,
)
from logwright.llm.skew import with_salted_aggregate
from logwright.workspace import materialize

# A duplicate of more than 50 words counts as a copied passage regardless of its line count.
PASSAGE_WORDS = 51


def dedup_lines(
    docs: DataFrame, min_lines: int = 3, gram: int = 2, min_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Remove duplicate lines and return ``doc_id``, ``n_lines``, ``n_removed`` and ``text``.

    A line is removed if it belongs to a run of at least ``min_lines`` lines or ``min_words`` words
    that also starts earlier, either in a document with a smaller id or in the same document. Lines
    are split on LF and compared by 64-bit hash. Blank lines neither count towards a run nor break
    it, and are removed if they fall inside a duplicate run.

    A null text has no lines and stays null. Null ids sort last, and texts that share an id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    """
    return _remove_duplicate_lines(docs, min_lines, gram, min_words).drop("row")


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 3, gram: int = 2, min_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Replace each text with its ``dedup_lines`` result, dropping rows that lose all their words."""
    deduped = _remove_duplicate_lines(docs, min_lines, gram, min_words)
    retained = deduped.filter((col("n_removed") == 0) | col("text").rlike(WORD))
    return retained.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def winnow_fingerprints(
    docs: DataFrame, min_lines: int, gram: int, long_line_words: float = inf
) -> DataFrame:
    """Return one row per ``fingerprint`` in each document.

    ``around`` holds the surrounding lines that a run may cover, and ``at`` is the fingerprint's
    index within them. A line counts as long if it has at least ``long_line_words`` words.
    """
    if not 1 <= gram <= min_lines:
        raise ValueError("gram must lie between 1 and min_lines")
    window_size = min_lines - gram + 1
    lines = col("lines")
    grams = col("grams")
    long_lines = col("long_lines")

    def hash_line(line, line_no):
        word_count = regexp_count(line, lit(WORD)).alias("words")
        return when(
            line.rlike(WORD),
            struct(line_no.alias("no"), xxhash64(line).alias("hash"), word_count),
        )

    def is_long_line(pos):
        return lines[pos]["words"] >= long_line_words

    def has_no_long_line(start):
        return ~exists(sequence(start, start + min_lines - 1), is_long_line)

    def hash_gram(start):
        return xxhash64(F.slice(lines, start + 1, gram)["hash"])

    def window_argmin(start):
        hashes = F.slice(grams, start + 1, window_size)
        return start + array_position(hashes, array_min(hashes)).cast("int") - 1

    def build_fingerprint(hash_value, pos, start):
        context = F.slice(lines, start + 1, pos - start + min_lines).alias("around")
        return struct(
            hash_value.alias("fingerprint"), context, (pos - start).alias("at")
        )

    def fingerprint_gram(pos):
        return build_fingerprint(
            grams[pos], pos, greatest(pos - window_size + 1, lit(0))
        )

    def fingerprint_long_line(pos, index):
        # A run is detected by its first long line, so the context can exclude earlier long lines.
        start = greatest(pos - min_lines + 1, get(long_lines, index - 1) + 1, lit(0))
        return build_fingerprint(lines[pos]["hash"], pos, start)

    raw_lines = split(col("text").cast("string"), "\n")
    df = docs.filter(col("text").isNotNull()).select(
        identity(), raw_lines.alias("split")
    )
    df = with_optimizer_barrier(df, lines=array_compact(transform("split", hash_line)))
    df = with_optimizer_barrier(
        df,
        grams=transform(index_range(size(lines) - gram + 1), hash_gram),
        long_lines=F.filter(index_range(size(lines)), is_long_line),
    )
    window_starts = F.filter(
        index_range(size(grams) - window_size + 1), has_no_long_line
    )
    min_positions = array_distinct(transform(window_starts, window_argmin))
    fingerprints = concat(
        transform(min_positions, fingerprint_gram),
        transform(long_lines, fingerprint_long_line),
    )
    return df.select("identity", inline(fingerprints))


def _find_duplicate_lines(
    docs: DataFrame, min_lines: int, gram: int, min_words: int
) -> DataFrame:
    """Return the duplicate line numbers as ``removed``, for each document that has any."""
    # A run that reaches ``min_words`` in under ``min_lines`` lines has a line at least this long.
    long_line_words = min_words / max(min_lines - 1, 1)
    fingerprints = materialize(
        winnow_fingerprints(docs, min_lines, gram, long_line_words)
    )
    with_counts = with_salted_aggregate(
        fingerprints, ["fingerprint"], F.sum, lit(1), "uses", ["identity"]
    )

    def is_candidate_run(length, start):
        word_count = sum(
            col("around")[start + offset]["words"] for offset in range(length)
        )
        meets_threshold = lit(length == min_lines) | (word_count >= min_words)
        return col("at").between(start, start + length - 1) & meets_threshold

    def build_run(length, start):
        run = F.slice("around", start + 1, length)
        location = struct("identity", run[0]["no"].alias("first"))
        last_line = run[length - 1]["no"]
        return struct(
            run["hash"].alias("run"), location.alias("place"), last_line.alias("last")
        )

    def build_candidate_runs(length):
        starts = F.filter(
            index_range(size("around") - length + 1), partial(is_candidate_run, length)
        )
        return transform(starts, partial(build_run, length))

    candidate_runs = concat(*map(build_candidate_runs, range(1, min_lines + 1)))
    runs = materialize(with_counts.filter("uses > 1").select(inline(candidate_runs)))
    with_earliest = with_salted_aggregate(
        runs, ["run"], F.min, col("place"), "earliest", ["place"]
    )
    duplicates = with_earliest.filter("place > earliest").groupBy(
        col("place.identity").alias("identity")
    )
    line_numbers = flatten(collect_set(sequence("place.first", "last")))
    return duplicates.agg(array_distinct(line_numbers).alias("removed"))


def _remove_duplicate_lines(
    docs: DataFrame, min_lines: int, gram: int, min_words: int
) -> DataFrame:
    df = docs.select(pack_row(), doc_id(), identity())
    df = df.join(
        _find_duplicate_lines(docs, min_lines, gram, min_words), "identity", "left"
    )
    text = col("row.text").cast("string")
    lines = col("lines")
    removed = col("removed")
    retained_lines = transform(
        array_except(index_range(size(lines)), removed), lambda i: lines[i]
    )
    df = with_optimizer_barrier(df, lines=split(text, "\n"))
    df = with_optimizer_barrier(
        df, text=nvl2(removed, array_join(retained_lines, "\n"), text)
    )
    return df.select(
        "row",
        "doc_id",
        coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
        coalesce(array_size(removed), lit(0)).cast("long").alias("n_removed"),
        "text",
    )
