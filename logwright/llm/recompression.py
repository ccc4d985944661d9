"""Locally consistent parsing of word sequences using recompression (Jeż, 2015).

Each round replaces runs of equal symbols, or adjacent left/right pairs, with new symbols. A new
symbol is identified by a hash of its children, and one bit of that hash classifies it as left or
right. All tasks therefore agree on hashes and sides without a shared dictionary, and equal
substrings anywhere in the corpus parse identically except near their boundaries. Each symbol
records the span of words it depends on, and is *interior* to every window containing that span.
"""

from typing import NamedTuple

import numpy as np

from logwright.llm.tasks import find_run_starts, mix_bits

# A run's boundaries depend on both neighbours, so run rounds shrink a window's interior quickly.
_PAIR_ROUNDS_PER_RUN_ROUND = 4
_PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_RUN_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)


class Symbols(NamedTuple):
    """Parallel arrays of each symbol's hash (``name``), length in words and dependency span."""

    name: np.ndarray
    size: np.ndarray
    needs_from: np.ndarray
    needs_to: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(field.take(indices) for field in self))


def hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash an ordered pair of symbols."""
    return mix_bits(left * _PAIR_FACTOR + right)


def compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Merge runs of equal symbols. Return the result and the indices of the merged symbols."""
    starts = find_run_starts(symbols.name)
    lengths = np.diff(starts, append=len(symbols.name))
    merged = np.flatnonzero(lengths > 1)
    hashes = symbols.name.take(starts)
    hashes[merged] = mix_bits(
        hashes[merged] * _RUN_FACTOR + lengths[merged].astype(np.uint64)
    )
    # The first and last runs may extend beyond the input, so they are not interior to any window.
    span_start = np.insert(symbols.needs_from, 0, -1).take(starts)
    span_end = np.append(symbols.needs_to, symbols.needs_to[-1] + 1).take(
        starts + lengths
    )
    sizes = symbols.size.take(starts) * lengths.astype(np.int32)
    return Symbols(hashes, sizes, span_start, span_end), merged


def compress_pairs(symbols: Symbols, round_no: int) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left/right pairs. Return the result and the indices of the merged symbols."""
    is_right = symbols.name & np.uint64(1 << round_no) != 0
    is_pair_end = np.append(False, ~is_right[:-1] & is_right[1:])
    starts = np.flatnonzero(~is_pair_end)
    merged = np.flatnonzero(np.append(is_pair_end[1:], False).take(starts))
    right_indices = starts.take(merged) + 1
    hashes = symbols.name.take(starts)
    sizes = symbols.size.take(starts)
    hashes[merged] = hash_pair(hashes[merged], symbols.name[right_indices])
    sizes[merged] += symbols.size[right_indices]
    # Merging depends on the previous symbol for a right symbol, and on the next for a left symbol.
    needs_prev = is_right.take(starts)
    span_start = np.insert(symbols.needs_from, 0, -1).take(starts + ~needs_prev)
    span_end = np.append(symbols.needs_to, symbols.needs_to[-1] + 1).take(
        starts + ~needs_prev
    )
    return Symbols(hashes, sizes, span_start, span_end), merged


def select_anchors(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each window's best interior symbol, and the hash array it refers to.

    ``word_hashes`` holds 64-bit hashes. Longer symbols are preferred, up to a sixth of the window,
    since they rarely match by chance. Ties go to the symbol interior to the most windows, then to
    the rightmost at the highest level. Selection depends only on the window's words, so equal
    windows get different occurrences of the same symbol hash.
    """
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, np.ones_like(positions), positions, positions + 1)
    candidates = []
    # Each pair round leaves about three quarters of the symbols.
    for round_no in range(int(np.log(window / 3) / np.log(4 / 3))):
        if round_no % _PAIR_ROUNDS_PER_RUN_ROUND == 0:
            symbols, merged = compress_runs(symbols)
            candidates.append(symbols.take(merged))
        symbols, merged = compress_pairs(symbols, round_no)
        candidates.append(symbols.take(merged))

    best = np.arange(window - 1, len(word_hashes), dtype=np.int64)
    if not candidates:
        return best, word_hashes
    candidates = Symbols(*map(np.concatenate, zip(*candidates)))
    first = np.maximum(candidates.needs_to - window, 0)
    last = np.minimum(candidates.needs_from, len(best) - 1)
    valid = np.flatnonzero(first <= last)
    window_counts = window + 1 - (candidates.needs_to - candidates.needs_from)
    scores = np.minimum(candidates.size, window // 6 + 1) * window + window_counts
    scores = scores[valid].astype(np.int64) << 32 | len(word_hashes) + valid
    best = np.maximum(
        best, _range_maxima(first[valid], last[valid], scores, len(best), window)
    )
    return best & 0xFFFFFFFF, np.concatenate([word_hashes, candidates.name])


def hash_windows(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Compute a 64-bit hash of every ``window`` consecutive words using prefix doubling."""
    digests, covered = word_hashes, 1
    while covered < window:
        step = min(covered, window - covered)
        digests = hash_pair(digests[:-step], digests[step:])
        covered = covered + step
    return digests


def _range_maxima(
    first, last, values: np.ndarray, count: int, max_length: int
) -> np.ndarray:
    """Return the maximum value of the ranges covering each of ``count`` positions, or 0 if none do.

    Uses a reverse sparse table: each range is split into two overlapping power-of-two blocks, and
    each block propagates its value down to its two halves.
    """
    levels = np.frexp(last - first + 1)[1].astype(np.int64) - 1
    blocks = np.zeros((max_length.bit_length(), count), np.int64)
    for start in first, last + 1 - (1 << levels):
        np.maximum.at(blocks.reshape(-1), levels * count + start, values)
    for level in range(len(blocks) - 1, 0, -1):
        half = 1 << level - 1
        parents = blocks[level]
        children = blocks[level - 1]
        np.maximum(children, parents, out=children)
        np.maximum(children[half:], parents[:-half], out=children[half:])
    return blocks[0]
