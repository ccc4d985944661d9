import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from logwright.llm import queries, skew
from logwright.llm.quality import (
    QualityRules,
    drop_low_quality,
    jensen_shannon_distance,
    build_language_references,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document,
    documents,
    generate_text,
    sort_rows,
    split_words,
)


def reference_quality_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * repeated_words > 20 * len(words)
    repeated_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        repeated_lines,
        repeated_words,
        base_failed,
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    cases = [
        ([1, 3], [2, 6]),
        ([5, 0], [0, 2]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
        ([1, 1], None),
    ]
    pairs_df = spark.createDataFrame(cases, "left ARRAY<INT>, right ARRAY<INT>")
    rows = pairs_df.select(jensen_shannon_distance(col("left"), col("right"))).collect()
    half_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert [row[0] for row in rows] == [
        0,
        1,
        pytest.approx(half_overlap_distance),
        None,
        None,
    ]


def test_builds_reference_distributions_per_language(spark):
    rows = [
        make_document(0, "b a b | | | c. b a d"),
        make_document(1, "Z Z", None),
        make_document(2, None, "mute"),
    ]
    rules = QualityRules(common_words=2, char_guard=1)
    references = {
        row.lang: row
        for row in build_language_references(documents(spark, rows), rules).collect()
    }
    assert references.keys() == {"xx", None}
    assert (references["xx"].common, references["xx"].usual_words) == (
        ["b", "a"],
        [3, 2, 5],
    )
    assert (references[None].common, references[None].usual_words) == (None, None)
    assert references[None].usual_chars == [0, 3333, 0, 6667, 0, 0, 0, 0, 0]


def test_distance_rules_reject_outliers_unless_below_minimum_length(spark):
    unusual_words = generate_text(2, 900).translate(
        str.maketrans("aeiouéklmnrstv", "bcdfgèhjpqwxyz")
    )
    short_text = "A B C D E F G H I J"
    texts = [
        generate_text(0, 300),
        generate_text(1, 300).upper(),
        unusual_words,
        short_text,
        "too few words",
    ]
    reference_docs = documents(
        spark, [generate_text(seed, 300) for seed in range(10, 30)]
    )
    docs = documents(
        spark, [*texts, make_document(5, generate_text(1, 300).upper(), "no reference")]
    )
    rows = (
        score_quality(docs, reference_docs=reference_docs).orderBy("doc_id").collect()
    )
    assert [row.kept for row in rows] == [True, False, False, True, False, True]
    assert rows[2].char_distance < 0.1 and rows[3].char_distance > 0.5


def test_base_rules_at_threshold_boundaries(spark):
    unique = [f"w{i}" for i in range(40)]
    repeated = [*"abcde", *"abcde"]
    texts = [unique[:9], unique[:10], repeated + unique, repeated + unique[:39]]
    scored_df = score_quality(
        documents(spark, [" ".join(text) for text in texts])
    ).orderBy("doc_id")
    assert [row.base_failed for row in scored_df.collect()] == [
        True,
        False,
        False,
        True,
    ]


def test_handles_edge_cases_with_broadcast_and_salted_joins(
    odd_docs, no_docs, monkeypatch
):
    rows = score_quality(odd_docs).collect()
    assert sort_rows(row[:7] for row in rows) == sort_rows(
        reference_quality_counts(*row[:2]) for row in EDGE_CASE_ROWS
    )
    assert all(row.kept is False for row in rows if row.base_failed)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    filtered_rows = drop_low_quality(odd_docs).collect()
    assert set(filtered_rows) <= set(odd_docs.collect())
    assert Counter(row.doc_id for row in filtered_rows) == Counter(
        row.doc_id for row in rows if row.kept
    )
    assert score_quality(no_docs).isEmpty()


def test_query_matches_reference_counts_and_human_labels_without_python_udfs(
    spark, sample_dir, sample
):
    result = queries.quality_rules(spark, sample_dir)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    rows = result.collect()
    assert sort_rows(row[:7] for row in rows) == sort_rows(
        reference_quality_counts(*row[:2]) for row in sample
    )
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").select(
        "doc_id", "quality"
    )
    labels = dict(labels_df.collect())
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
