"""Compress blocks of token ids using a range coder with an adaptive context-mixing model.

A block's ids are split into lanes of up to ``LANE_LENGTH``. Each lane has its own coder. All lanes
advance in lockstep and update a shared model, so a step takes only a few array operations. The
model is reset for every block, so blocks can be validated and decoded independently.

Block layout (all integers are little-endian):

    magic "LWT1" | vocabulary size u32 | id count u64 | crc32 of the ids as u32 values
    | code words per lane, u16 each | the lanes' code words, u32 each | crc32 of all preceding bytes
"""

import struct
import zlib

import numpy as np

from logwright.llm.tasks import lengths_to_offsets
from logwright.llm.tokens import ID_TYPE

LANE_LENGTH = 512
MAX_VOCABULARY = 1 << 20

_MAGIC = b"LWT1"
_HEADER = struct.Struct("<4sIQI")
_WEIGHT_BITS = 8
_CONTEXT_BITS = 18
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_WORD_MODULUS = np.uint64(1 << 32)


class CorruptBlock(ValueError):
    """Raised when a block's bytes or decoded ids fail checksum validation."""


class _SuccessorTable:
    """Track each context's predicted next id and its confidence using a running majority vote."""

    def __init__(self, n_contexts: int):
        self._entries = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        entries = self._entries.take(contexts)
        self._contexts = contexts
        self.guess, self.confidence = (
            entries >> _CONFIDENCE_BITS,
            entries & _MAX_CONFIDENCE,
        )

    def learn(self, ids: np.ndarray) -> np.ndarray:
        """Update confidence (+2 per hit, -1 per miss), replacing the prediction if negative."""
        hit = self.guess == ids
        confidence = np.minimum(
            self.confidence + hit * np.int32(3) - 1, _MAX_CONFIDENCE
        )
        # All ones where the prediction is replaced. Masking is several times faster than branching.
        replace_mask = confidence >> 31
        prediction = self.guess ^ (self.guess ^ ids) & replace_mask
        self._entries[self._contexts] = (
            prediction << _CONFIDENCE_BITS | confidence & ~replace_mask
        )
        return hit


class _MixtureModel:
    """Model each lane's next-id distribution as integer widths that sum to 2 ** ``total_bits``.

    The distribution is a weighted sum of the observed id frequencies (order 0) and the predictions
    from the previous id (order 1) and previous two ids (order 2). Weights track each component's
    hit rate per state, where a state is both predictions' confidences and whether they agree.
    """

    def __init__(self, vocab_size: int, n_lanes: int):
        self._table_bits = (vocab_size - 1).bit_length() + 3
        self.total_bits = self._table_bits + _WEIGHT_BITS
        self._first = _SuccessorTable(vocab_size)
        self._second = _SuccessorTable(1 << _CONTEXT_BITS)
        self._last = self._before_last = np.zeros(n_lanes, np.int64)
        self._counts = np.zeros(vocab_size, np.int64)
        self._wins = np.tile([6, 1, 1], (2 << 2 * _CONFIDENCE_BITS, 1))
        self._recent: list[tuple[np.ndarray, ...]] = []
        self._steps = 0
        self._rebuild_tables()
        self._predict()

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of the coding interval for each lane's id."""
        rows = ids.astype(np.intp)
        start = self._scale * self._starts.take(rows)
        width = self._scale * self._widths.take(rows)
        for predictor, mass in (self._first, self._first_mass), (
            self._second,
            self._second_mass,
        ):
            start += mass * (predictor.guess < ids)
            width += mass * (predictor.guess == ids)
        return start.astype(np.uint64), width.astype(np.uint64)

    def locate(self, values: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's value.

        Subtracting the predictions' probability mass reduces this to an order-0 table lookup.
        """
        first = self._first.guess
        second = self._second.guess
        first_low = self._scale * self._starts.take(first) + self._second_mass * (
            second < first
        )
        second_low = self._scale * self._starts.take(second) + self._first_mass * (
            first <= second
        )
        mass_below = np.minimum(np.maximum(values - first_low, 0), self._first_mass)
        mass_below += np.minimum(np.maximum(values - second_low, 0), self._second_mass)
        return self._owners.take((values - mass_below) // self._scale)

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with each lane's id and predict the next one."""
        hit_order = np.maximum(
            self._first.learn(ids), self._second.learn(ids) * np.int8(2)
        )
        self._recent.append((ids, self._state, hit_order))
        self._before_last, self._last = self._last, ids.astype(np.int64)
        self._steps += 1
        if self._steps.bit_count() == 1 and self._steps < LANE_LENGTH:
            self._tally_recent()
            self._rebuild_tables()
        self._predict()

    def _predict(self) -> None:
        first, second = self._first, self._second
        context_hash = (self._before_last * 0x2545F491 + self._last * 0x9E3779B1) >> 12
        first.predict(self._last)
        second.predict(context_hash & (1 << _CONTEXT_BITS) - 1)
        confidences = first.confidence << _CONFIDENCE_BITS | second.confidence
        self._state = confidences << 1 | (first.guess == second.guess)
        self._scale, self._first_mass, self._second_mass = self._weights.take(
            self._state, axis=1
        )

    def _tally_recent(self) -> None:
        ids, states, hit_orders = map(np.concatenate, zip(*self._recent))
        self._counts += np.bincount(
            ids.compress(hit_orders == 0), minlength=len(self._counts)
        )
        self._wins += np.bincount(
            states * 3 + hit_orders, minlength=self._wins.size
        ).reshape(-1, 3)
        self._recent = []

    def _rebuild_tables(self) -> None:
        self._widths = _quantize_counts(
            self._counts + (not self._counts.any()), 1 << self._table_bits
        )
        self._starts = lengths_to_offsets(self._widths).astype(np.int32)
        self._owners = np.repeat(
            np.arange(len(self._widths), dtype=np.int32), self._widths
        )
        self._weights = _quantize_counts(self._wins, 1 << _WEIGHT_BITS).T.copy()
        self._weights[1:] <<= self._table_bits


def _quantize_counts(counts: np.ndarray, total: int) -> np.ndarray:
    """Scale ``counts`` to positive integers that sum to ``total`` along the last axis."""
    cumulative = np.cumsum(counts, axis=-1)
    budget = total - counts.shape[-1]
    return (np.diff(cumulative * budget // cumulative[..., -1:], prepend=0) + 1).astype(
        np.int32
    )


def _lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the lane and step counts for ``n_ids`` ids. The last lane is zero-padded."""
    n_lanes = max(-(-n_ids // LANE_LENGTH), 1)
    return n_lanes, -(-n_ids // n_lanes)


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress token ids into a block. Every id must be less than ``vocab_size``."""
    ids = np.ascontiguousarray(ids, ID_TYPE)
    if not ids.max(initial=0) < vocab_size <= MAX_VOCABULARY:
        raise ValueError(f"ids must lie in a vocabulary of at most {MAX_VOCABULARY}")
    n_lanes, n_steps = _lane_shape(len(ids))
    grid = np.pad(ids.astype(np.int32), (0, n_lanes * n_steps - len(ids))).reshape(
        n_lanes, n_steps
    )
    model = _MixtureModel(vocab_size, n_lanes)
    low, range_size = np.zeros(n_lanes, np.uint64), np.full(
        n_lanes, 2**64 - 1, np.uint64
    )
    carry = np.zeros(n_lanes, bool)
    # Carries are stored in bit 32 of the next word and propagated once all words are emitted.
    words, n_written = np.zeros((n_steps + 1, n_lanes), np.uint64), np.zeros(
        n_lanes, np.int64
    )

    def advance(amount: np.ndarray) -> None:
        low[:] += amount
        carry[:] |= low < amount

    def emit(lanes: np.ndarray) -> None:
        words[n_written[lanes], lanes] = carry[lanes] * _WORD_MODULUS + (
            low[lanes] >> 32
        )
        n_written[lanes] += 1
        low[lanes] <<= 32
        range_size[lanes] <<= 32
        carry[lanes] = False

    for step_ids in grid.T.copy():
        start, width = model.interval(step_ids)
        unit = range_size >> model.total_bits
        advance(unit * start)
        range_size = unit * width
        emit(np.flatnonzero(range_size < _WORD_MODULUS))
        model.learn(step_ids)
    advance(_WORD_MODULUS - 1)
    emit(np.arange(n_lanes))

    words = words[: n_written.max()]
    for i in range(len(words) - 1, 0, -1):
        words[i - 1] += words[i] >> 32
    payload = words.astype("<u4").T[np.arange(len(words)) < n_written[:, None]]
    header = _HEADER.pack(_MAGIC, vocab_size, len(ids), zlib.crc32(ids))
    block = header + n_written.astype("<u2").tobytes() + payload.tobytes()
    return block + zlib.crc32(block).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``CorruptBlock`` if validation fails."""
    checksum_matches = zlib.crc32(block[:-4]) == int.from_bytes(block[-4:], "little")
    if not (checksum_matches and block.startswith(_MAGIC)):
        raise CorruptBlock("a token block's bytes fail their checksum")
    _, vocab_size, n_ids, ids_checksum = _HEADER.unpack_from(block)
    n_lanes, n_steps = _lane_shape(n_ids)
    offsets = lengths_to_offsets(np.frombuffer(block, "<u2", n_lanes, _HEADER.size))
    payload = np.frombuffer(block, "<u4", offsets[-1], _HEADER.size + 2 * n_lanes)
    # The decoder reads one word ahead, so pad each lane with a trailing zero.
    words = np.insert(payload, offsets[1:], 0).astype(np.uint64)
    cursor = offsets[:-1] + np.arange(n_lanes) + 2
    value = words[cursor - 2] << 32 | words[cursor - 1]
    range_size = np.full(n_lanes, 2**64 - 1, np.uint64)
    model = _MixtureModel(vocab_size, n_lanes)
    grid = np.empty((n_steps, n_lanes), ID_TYPE)

    for step in range(n_steps):
        unit = range_size >> model.total_bits
        grid[step] = step_ids = model.locate((value // unit).astype(np.int32))
        start, width = model.interval(step_ids)
        value -= unit * start
        range_size = unit * width
        refill_lanes = np.flatnonzero(range_size < _WORD_MODULUS)
        value[refill_lanes] = value[refill_lanes] << 32 | words[cursor[refill_lanes]]
        range_size[refill_lanes] <<= 32
        cursor[refill_lanes] += 1
        model.learn(step_ids)

    ids = grid.T.ravel()[:n_ids]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlock("a token block's ids fail their checksum")
    return ids
