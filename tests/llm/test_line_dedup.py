import random
from itertools import product

import pytest

from logwright.llm import queries, queries_sql
from logwright.llm.line_dedup import (
    dedup_lines,
    drop_repeated_lines,
    winnow_fingerprints,
)
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document,
    documents,
    generate_text,
    sort_rows,
    split_words,
)


def brute_force(rows: list, min_lines: int = 3, min_words: int = 51) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda d: (d[0] is None, d[0] or 0)
    ):
        lines = [] if text is None else text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        removed = set()
        for start, length in product(
            range(len(nonblank_indices)), range(1, min_lines + 1)
        ):
            run = nonblank_indices[start : start + length]
            n_words = sum(len(split_words(lines[i])) for i in run)
            if len(run) < length or (length < min_lines and n_words < min_words):
                continue
            if (content := tuple(lines[i] for i in run)) in seen:
                removed.update(range(run[0], run[-1] + 1))
            seen.add(content)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (doc_id, len(lines), len(removed), deduped_text)
    return sort_rows(results[row[:2]] for row in rows)


def test_removes_later_duplicate_runs_and_keeps_short_repeats(spark):
    texts = ["a\nb\nc\nd", "x\nb\n\nc\nd\ny", "a\nb\nz", "p\nq\nr\nmid\np\nq\nr"]
    assert sort_rows(dedup_lines(documents(spark, texts))) == [
        (0, 4, 0, "a\nb\nc\nd"),
        (1, 6, 4, "x\ny"),
        (2, 3, 0, "a\nb\nz"),
        (3, 7, 3, "p\nq\nr\nmid"),
    ]


@pytest.mark.parametrize("min_lines, gram", [(1, 1), (3, 2), (4, 1), (6, 3)])
def test_matches_brute_force_with_few_distinct_lines(spark, min_lines, gram):
    rng = random.Random(min_lines)
    texts = (
        "\n".join(rng.choices([*"abcd", " "], k=rng.randrange(30))) for _ in range(60)
    )
    rows = [make_document(i, text) for i, text in enumerate(texts)]
    result = dedup_lines(documents(spark, rows), min_lines, gram)
    assert sort_rows(result) == brute_force(rows, min_lines)


def test_removes_one_or_two_line_duplicates_over_fifty_words(spark):
    def make_line(seed, n_words):
        return generate_text(seed, n_words, per_line=n_words)

    long_texts = [
        make_line(1, 51),
        f"{make_line(2, 25)}\n\n{make_line(3, 26)}",
        f"{make_line(4, 60)}\n{make_line(5, 2)}",
    ]
    short_texts = [make_line(6, 50), f"{make_line(7, 24)}\n{make_line(8, 26)}"]
    with_context = [
        f"before {i}\n{text}\nafter {i}"
        for i, text in enumerate(long_texts + short_texts)
    ]
    internal_duplicate = f"{make_line(9, 70)}\nbetween\n{make_line(9, 70)}"
    docs = documents(
        spark,
        [*long_texts, *short_texts, *with_context, *long_texts, internal_duplicate],
    )
    assert [
        (row.n_removed, row.text) for row in sorted(dedup_lines(docs).collect())
    ] == [
        *((0, text) for text in long_texts + short_texts),
        (1, "before 0\nafter 0"),
        (3, "before 1\nafter 1"),
        (2, "before 2\nafter 2"),
        *((0, text) for text in with_context[3:]),
        (1, ""),
        (3, ""),
        (2, ""),
        (1, f"{make_line(9, 70)}\nbetween"),
    ]


@pytest.mark.parametrize(
    "min_lines, gram, min_words", [(2, 2, 30), (3, 2, 51), (5, 3, 80)]
)
def test_matches_brute_force_with_mixed_line_lengths(spark, min_lines, gram, min_words):
    rng = random.Random(min_lines)
    lines = [" ".join("w" * n_words) for n_words in (0, 1, 2, 19, 20, 25, 26, 50, 51)]
    texts = ("\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(80))
    rows = [make_document(i, text) for i, text in enumerate(texts)]
    result = dedup_lines(documents(spark, rows), min_lines, gram, min_words)
    assert sort_rows(result) == brute_force(rows, min_lines, min_words)


def test_winnowing_selects_only_window_minima(spark):
    fingerprints_df = winnow_fingerprints(
        documents(spark, [generate_text(1, 8000)]), min_lines=10, gram=2
    )
    assert fingerprints_df.count() == pytest.approx(1000 * 2 / (9 + 1), rel=0.2)


def test_query_matches_brute_force(spark, sample_dir, sample):
    assert sort_rows(queries.line_dedup(spark, sample_dir)) == brute_force(sample)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert sort_rows(dedup_lines(odd_docs)) == brute_force(EDGE_CASE_ROWS)
    assert dedup_lines(no_docs).isEmpty()


def test_filter_drops_only_emptied_documents_and_preserves_columns(odd_docs):
    deduped_df = drop_repeated_lines(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    expected = [
        (doc_id, text)
        for doc_id, _, _, text in brute_force(EDGE_CASE_ROWS)
        if doc_id != 4
    ]
    assert sort_rows(deduped_df.select("doc_id", "text")) == sort_rows(expected)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.LINE_DEDUP, sample_dir)
    assert_same_table(queries.line_dedup(spark, sample_dir), expected)
