import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logwright.llm import queries, queries_sql
from logwright.llm.recompression import select_anchors
from logwright.llm.substring_dedup import dedup_substrings
from logwright.llm.tasks import find_run_starts, mix_bits
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document,
    documents,
    sort_rows,
    split_words,
)


def brute_force(rows: list, window: int = 35) -> list[tuple]:
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    ngram_counts = Counter(
        ngram for row in rows for ngram in get_ngrams(split_words(row.text))
    )
    results = []
    for row in rows:
        words = split_words(row.text)
        starts = (
            i for i, ngram in enumerate(get_ngrams(words)) if ngram_counts[ngram] > 1
        )
        removed = {pos for start in starts for pos in range(start, start + window)}
        indent, *words_with_spacing = re.split(
            r"(?<!\S)(?=\S)", row.text or "", flags=re.ASCII
        )
        deduped_text = indent + "".join(
            word for pos, word in enumerate(words_with_spacing) if pos not in removed
        )
        results.append((row.doc_id, len(words), len(removed), deduped_text))
    return sort_rows(results)


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 70), st.integers(1, 40), st.randoms(use_true_random=True))
def test_identical_windows_map_to_distinct_occurrences_of_same_anchor(
    window, alphabet_size, rng
):
    phrases = [
        rng.choices(range(alphabet_size), k=rng.randint(1, 2 * window))
        for _ in range(4)
    ]
    sequence = [word for _ in range(window + 8) for word in rng.choice(phrases)][:600]
    occurrences, anchor_hashes = select_anchors(
        mix_bits(np.array(sequence, np.uint64) + 1), window
    )
    occurrences_by_ngram = defaultdict(list)
    for i, occurrence in enumerate(occurrences):
        occurrences_by_ngram[tuple(sequence[i : i + window])].append(occurrence)
    assert len(occurrences) == len(sequence) - window + 1
    for group in occurrences_by_ngram.values():
        assert len(set(anchor_hashes[group])) == 1 and len(set(group)) == len(group)


def test_selects_far_fewer_anchors_than_windows():
    occurrences, _ = select_anchors(mix_bits(np.arange(1, 50_000, dtype=np.uint64)), 35)
    assert len(find_run_starts(occurrences)) < len(occurrences) / 8


def test_removes_all_copies_of_window_length_duplicate_and_keeps_shorter_repeats(spark):
    passage, short_passage = (
        [f"{prefix}{i}" for i in range(size)] for prefix, size in (("p", 35), ("s", 34))
    )
    texts = [
        ["a", *passage, "b"],
        [*passage, "c"],
        ["d", *short_passage],
        [*short_passage, "e"],
        passage[:20],
        passage[20:],
    ]
    result = dedup_substrings(
        documents(spark, ["\t".join(text) for text in texts])
    ).collect()
    assert {row.doc_id: row.text for row in result if row.n_removed} == {
        0: "a\tb",
        1: "c",
    }


def test_preserves_whitespace_outside_duplicate_spans(spark):
    texts = [
        "Title\n\n  x y\nz\n\nlast line\n",
        " x y z ",
        "  clean\r\n\ttext ",
        "é x y z",
    ]
    result = dedup_substrings(documents(spark, texts).coalesce(1), window=3).orderBy(
        "doc_id"
    )
    assert [row.text for row in result.collect()] == [
        "Title\n\n  last line\n",
        " ",
        texts[2],
        "é ",
    ]


@pytest.mark.parametrize("window", [1, 4, 12, 35])
def test_matches_brute_force_with_phrases_shared_across_blocks(spark, window):
    rng = random.Random(window)
    phrases = [" ".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(25)]
    rows = [
        make_document(i, " ".join(rng.choices(phrases, k=i % 9))) for i in range(80)
    ]
    result = dedup_substrings(documents(spark, rows), window, block_bytes=700)
    assert sort_rows(result) == brute_force(rows, window)


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    assert sort_rows(dedup_substrings(odd_docs)) == brute_force(EDGE_CASE_ROWS)
    assert sort_rows(dedup_substrings(documents(spark, [None]))) == [(0, 0, 0, "")]
    assert dedup_substrings(no_docs).isEmpty()


def test_query_matches_brute_force(spark, sample_dir, sample):
    expected = (
        (*fields, hashlib.sha256(" ".join(split_words(text)).encode()).hexdigest())
        for *fields, text in brute_force(sample)
    )
    assert sort_rows(queries.substring_dedup(spark, sample_dir)) == sort_rows(expected)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.SUBSTRING_DEDUP, sample_dir)
    assert_same_table(queries.substring_dedup(spark, sample_dir), expected)
