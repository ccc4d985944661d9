"""Detect credentials in documents by known formats or by estimated guessing cost.

Three patterns detect secrets by format alone. Many other contexts suggest a credential but usually
contain a placeholder or plain prose, so their values are reported only if ``guess_cost`` scores
them as hard to guess. Its dictionary is first ranked over the whole corpus, so common words score
low in every language.
"""

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    desc,
    explode,
    floor,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    regexp_extract_all,
)

from logwright.llm.corpus import doc_id, text_or_empty
from logwright.llm.guess_cost import (
    LONGEST_WORD,
    SHORTEST_WORD,
    find_min_cost_segmentation,
    total_bits,
)
from logwright.llm.tasks import Batches, map_batches
from logwright.workspace import materialize

HEURISTIC_KIND = "credential"
# Secrets detectable by format alone: kind -> (pattern, minimum value length).
SECRET_FORMATS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}

# Contexts that suggest a credential: config settings, CLI options, headers, sentences and URLs.
_KEY_NAME = r"(?:api|access|private)[_-]?key"
_CREDENTIAL_NAME = (
    rf"(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|{_KEY_NAME})"
)
_CREDENTIAL_VALUE = r"""["']?([^\x00-\x20"']*[^\x00-\x20"'.,;])"""
_CONTEXT_PATTERNS = (
    rf"""(?i:{_CREDENTIAL_NAME}(?:_key)?)["']? *(?:=>|:=|[:=]) *{_CREDENTIAL_VALUE}""",
    rf"(?i:--{_CREDENTIAL_NAME}|\bbearer|pass(?:word|phrase) (?:is|was)) +{_CREDENTIAL_VALUE}",
    r"://[^\x00-\x20/:@]+:([^\x00-\x20/@]+)@",
)
# Common credential placeholders, prefixes and weak passwords.
_PLACEHOLDERS = """
    password secret token key api admin test example sample your here change changeme default dummy
    placeholder redacted hidden none null true false empty required user root guest login pass
    welcome letmein qwerty access private string value enter insert replace bearer
""".split()

_BANDS_PER_DOUBLING = 8
_KINDS = (*SECRET_FORMATS, HEURISTIC_KIND)
_CANDIDATE_PATTERN = "|".join(
    [*(pattern for pattern, _ in SECRET_FORMATS.values()), *_CONTEXT_PATTERNS]
)
_SCORED_PATTERNS = (SECRET_FORMATS["assign"][0], *_CONTEXT_PATTERNS)
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "guess_bits": pa.float64(),
        "parts": pa.string(),
    }
)


def rank_words_by_document_frequency(docs: DataFrame, top_n: int) -> list[str]:
    """Return the ``top_n`` lowercased words in descending order of document frequency.

    A document does not contribute to the counts of words in its own credential values, even if
    they also appear elsewhere in its text. This keeps a secret from ranking as a common word when
    its document is heavily duplicated.

    A histogram of the counts sets a frequency cutoff before sorting. Without it, every task would
    send its own ``top_n`` words.
    """
    words = array_except(_extract_letter_runs("text"), _extract_letter_runs("values"))
    doc_words = _with_credential_values(docs).select(explode(words).alias("word"))
    counts = materialize(
        doc_words.filter(length("word") <= LONGEST_WORD).groupBy("word").count()
    )
    band = floor(log2("count") * _BANDS_PER_DOUBLING)
    min_band, total_words = 0, 0
    for min_band, words_in_band in sorted(
        counts.groupBy(band).count().collect(), reverse=True
    ):
        if (total_words := total_words + words_in_band) >= top_n:
            break
    candidates = counts.filter(band >= min_band)
    return [
        row.word
        for row in candidates.orderBy(desc("count"), "word").limit(top_n).collect()
    ]


def scan_secrets(
    docs: DataFrame, min_bits: float = 30.0, dictionary_size: int = 50_000
) -> DataFrame:
    """Scan documents for secrets and return ``doc_id`` and ``findings``.

    Findings are sorted by start, then by kind in ``SECRET_FORMATS`` order. Each has a ``kind``, and
    a ``start`` and exclusive ``end`` in code points. A ``SECRET_FORMATS`` finding spans the whole
    match. A ``credential`` finding spans a value in a credential context, and is reported if its
    guessing cost is at least ``min_bits`` and no other finding covers it. Assigned values and
    credentials also include ``guess_bits`` and ``parts``, the segment kinds of their minimum-cost
    segmentation.

    Null or empty texts have no findings. All rows are returned, even with null or duplicate ids.
    """
    dictionary = dict.fromkeys(
        [*_PLACEHOLDERS, *rank_words_by_document_frequency(docs, dictionary_size)]
    )
    ranks = {word: rank for rank, word in enumerate(dictionary, start=1)}

    def scan_batches(batches: Batches) -> Batches:
        for batch in batches:
            # Prefilter with Arrow's regex engine to skip the many texts with no candidate match.
            candidate_mask = pc.match_substring_regex(
                batch["text"], _CANDIDATE_PATTERN
            ).to_pylist()
            findings = [
                find_secrets(text.as_py(), ranks, min_bits) if is_candidate else []
                for text, is_candidate in zip(batch["text"], candidate_mask)
            ]
            column = pa.array(findings, pa.list_(_FINDING_TYPE))
            yield pa.record_batch({"doc_id": batch["doc_id"], "findings": column})

    finding_schema = (
        "STRUCT<kind STRING, start LONG, end LONG, guess_bits DOUBLE, parts STRING>"
    )
    texts = docs.select(doc_id(), make_valid_utf8(text_or_empty()).alias("text"))
    return map_batches(
        texts, scan_batches, f"doc_id LONG, findings ARRAY<{finding_schema}>"
    )


def find_secrets(text: str, ranks: Mapping[str, int], min_bits: float) -> list[dict]:
    """Return the findings for a single text, as described in ``scan_secrets``."""
    findings, covered = [], bytearray(len(text))

    def add_finding(kind: str, start: int, end: int, score: dict) -> None:
        findings.append({"kind": kind, "start": start, "end": end} | score)
        covered[start:end] = b"\1" * (end - start)

    for kind, (pattern, min_length) in SECRET_FORMATS.items():
        for match in _find_matches(pattern, text):
            if len(match[1]) >= min_length:
                add_finding(
                    kind,
                    *match.span(),
                    _score_credential(match[1], ranks) if kind == "assign" else {},
                )
    for pattern in _CONTEXT_PATTERNS:
        for match in _find_matches(pattern, text):
            if not all(covered[slice(*match.span(1))]):
                score = _score_credential(match[1], ranks)
                if score["guess_bits"] >= min_bits:
                    add_finding(HEURISTIC_KIND, *match.span(1), score)
    return sorted(
        findings, key=lambda finding: (finding["start"], _KINDS.index(finding["kind"]))
    )


def _extract_letter_runs(column: str) -> Column:
    return regexp_extract_all(lower(column), lit(rf"\p{{L}}{{{SHORTEST_WORD},}}"), 0)


def _with_credential_values(docs: DataFrame) -> DataFrame:
    """Return each ``text`` with the space-separated ``values`` that ``find_secrets`` may score."""

    def extract_values(text: str) -> str:
        return " ".join(
            match[1]
            for pattern in _SCORED_PATTERNS
            for match in _find_matches(pattern, text)
        )

    def append_values(batches: Batches) -> Batches:
        for batch in batches:
            candidate_mask = pc.match_substring_regex(
                batch["text"], "|".join(_SCORED_PATTERNS)
            ).to_pylist()
            values = [
                extract_values(text.as_py()) if is_candidate else ""
                for text, is_candidate in zip(batch["text"], candidate_mask)
            ]
            yield batch.append_column("values", pa.array(values, pa.string()))

    texts = docs.select(make_valid_utf8(text_or_empty()).alias("text"))
    return map_batches(texts, append_values, "text STRING, values STRING")


def _find_matches(pattern: str, text: str) -> Iterator[re.Match]:
    return re.finditer(pattern, text, re.ASCII)


def _score_credential(value: str, ranks: Mapping[str, int]) -> dict:
    parts = find_min_cost_segmentation(value, ranks)
    return {
        "guess_bits": total_bits(parts),
        "parts": "+".join(part.kind for part in parts),
    }
