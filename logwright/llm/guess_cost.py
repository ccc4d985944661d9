"""Estimate the guesses needed to crack a password from its minimum-cost pattern segmentation.

Based on Wheeler, "Low-Budget Password Strength Estimation" (2016). Costs are measured in bits
(log2 of the number of guesses). The running time is linear in the password length.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain, groupby, pairwise
from math import log2
from typing import NamedTuple

SHORTEST_WORD, LONGEST_WORD = 3, 20

# US keyboard rows, unshifted and shifted.
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEY_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEYS = {
    key: (row, column)
    for rows in (_KEY_ROWS, _SHIFTED_KEY_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
# (row, column) offsets to adjacent keys. Each row is staggered to the right of the one above.
_KEY_STEPS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Maps leetspeak characters back to the letters they replace.
_LEET_SUBSTITUTIONS = str.maketrans("013457@$!", "oieastasi")

_YEAR = r"(?:19|20)?\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_DATE_ORDERS = ((_YEAR, _MONTH, _DAY), (_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR))
# Maps each date regex to the size of its search space. Lookaheads allow overlapping matches.
_DATE_PATTERNS = {re.compile(r"(?=((?:19|20)\d\d))"): 200} | {
    re.compile(rf"(?=({first}([-/._]?){second}\2{third}))"): 200
    * 366
    * len(_DATE_ORDERS)
    for first, second, third in _DATE_ORDERS
}
_REPEAT = re.compile(r"(.{1,32}?)\1+", re.DOTALL)
_ALPHABETS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
)

# Per-part penalty, since an attacker must also guess which pattern type comes next.
_BITS_PER_PART = 2.0


class PasswordPart(NamedTuple):
    """A password span (end exclusive) with its pattern ``kind`` and guess cost in bits."""

    kind: str
    start: int
    end: int
    bits: float


def find_min_cost_segmentation(
    password: str, word_ranks: Mapping[str, int]
) -> list[PasswordPart]:
    """Return the segmentation with the lowest total cost.

    ``word_ranks`` maps lower-case words to their 1-based frequency rank.

    Uses dynamic programming. At each position it tracks the best segmentation so far and the best
    one ending in a brute-force span, which can be extended without another per-part penalty.
    """
    matches_by_end = defaultdict(list)
    for part in match_patterns(password, word_ranks):
        matches_by_end[part.end].append(part)
    bits_per_char = brute_force_bits_per_char(password)
    min_costs = [0.0]
    last_parts = []
    brute_force_start = 0

    def cumulative_cost(part: PasswordPart) -> float:
        return min_costs[part.start] + _BITS_PER_PART + part.bits

    for end in range(1, len(password) + 1):
        starts = (brute_force_start, end - 1)
        spans = (
            PasswordPart("brute_force", start, end, (end - start) * bits_per_char)
            for start in starts
        )
        brute_force_part = min(spans, key=cumulative_cost)
        brute_force_start = brute_force_part.start
        last_parts.append(
            min([*matches_by_end[end], brute_force_part], key=cumulative_cost)
        )
        min_costs.append(cumulative_cost(last_parts[-1]))

    parts, end = [], len(password)
    while end:
        parts.append(last_parts[end - 1])
        end = parts[-1].start
    return parts[::-1]


def total_bits(parts: list[PasswordPart]) -> float:
    """Return the total cost of a segmentation in bits."""
    return sum(part.bits for part in parts) + _BITS_PER_PART * max(len(parts) - 1, 0)


def brute_force_bits_per_char(password: str) -> float:
    """Return the brute-force cost per character, given the character classes in the password."""
    chars = set(password)
    charset_size = sum(
        len(alphabet) for alphabet in _ALPHABETS if not chars.isdisjoint(alphabet)
    )
    return log2(max(charset_size + 100 * bool(chars.difference(*_ALPHABETS)), 1))


def match_patterns(
    password: str, word_ranks: Mapping[str, int]
) -> Iterator[PasswordPart]:
    """Yield all dictionary word, date, repeat, keyboard walk and sequence matches."""
    return chain(
        _match_dictionary_words(password, word_ranks),
        _dates(password),
        _match_repeats(password, word_ranks),
        _match_keyboard_walks(password),
        _match_sequences(password),
    )


def _case_bits(span: str) -> int:
    if span == span.lower():
        return 0
    return 1 if span in (span.upper(), span.capitalize()) else len(span)


def _match_dictionary_words(
    password: str, word_ranks: Mapping[str, int]
) -> Iterator[PasswordPart]:
    lower = password.translate(_TO_LOWER)
    for variant, leet_bits in {
        lower.translate(_LEET_SUBSTITUTIONS): 2,
        lower: 0,
    }.items():
        for start in range(len(password)):
            for end in range(
                start + SHORTEST_WORD, min(start + LONGEST_WORD, len(password)) + 1
            ):
                if rank := word_ranks.get(variant[start:end]):
                    bits = log2(rank) + leet_bits + _case_bits(password[start:end])
                    yield PasswordPart("word", start, end, bits)


def _dates(password: str) -> Iterator[PasswordPart]:
    for pattern, num_dates in _DATE_PATTERNS.items():
        for match in pattern.finditer(password):
            yield PasswordPart("date", *match.span(1), log2(num_dates))


def _match_repeats(
    password: str, word_ranks: Mapping[str, int]
) -> Iterator[PasswordPart]:
    for match in _REPEAT.finditer(password):
        unit_bits = total_bits(find_min_cost_segmentation(match[1], word_ranks))
        yield PasswordPart(
            "repeat", *match.span(), unit_bits + log2(len(match[0]) // len(match[1]))
        )


def _stretches(steps: list, key_func) -> Iterator[tuple[int, int]]:
    """Yield spans of three or more characters whose steps share one truthy ``key_func`` value."""
    start = 0
    for key, group in groupby(steps, key_func):
        length = len(list(group))
        if key and length >= 2:
            yield start, start + length + 1
        start += length


def _match_keyboard_walks(password: str) -> Iterator[PasswordPart]:
    key_pairs = pairwise(map(_KEYS.get, password))
    steps = [
        prev and curr and (curr[0] - prev[0], curr[1] - prev[1])
        for prev, curr in key_pairs
    ]
    for start, end in _stretches(steps, _KEY_STEPS.__contains__):
        num_segments = len(list(groupby(steps[start : end - 1])))
        bits = log2(len(_KEYS) * (end - start)) + num_segments * log2(len(_KEY_STEPS))
        yield PasswordPart(
            "keyboard_walk", start, end, bits + _case_bits(password[start:end])
        )


def _match_sequences(password: str) -> Iterator[PasswordPart]:
    steps = [ord(curr) - ord(prev) for prev, curr in pairwise(password)]
    for start, end in _stretches(steps, lambda step: abs(step) == 1 and step):
        bits = brute_force_bits_per_char(password[start]) + log2(2 * (end - start))
        yield PasswordPart("sequence", start, end, bits)
