"""Token ids of whole texts, with each distinct word encoded once instead of at every use."""

import os
import re
import struct
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from logwright.llm.tasks import lengths_to_offsets, pack, flatten_with_offsets

# Ids are handed to users as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_MAX_CACHED_PIECES = 600_000
_LATIN_LETTERS = "".join(
    char for char in map(chr, range(0x180)) if char.lower().isalpha()
)
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")
_PROBE_TEXT = "A  cat's\tΣ é,\u0301 x.\nIt'll 12 345!\n\n b \u00a0 c \n\u3000d... (e), 字 f_g\r\n h "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's definition, which travels to the tasks, and the id that ends each document."""

    definition: str
    size: int
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Read a tokenizer's JSON file from a folder, by default ``TOKENIZER_DIR``."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        size = max(*Tokenizer.from_str(definition).get_vocab().values(), end_id) + 1
        return cls(definition, size, end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text closed by the end id, and the texts' offsets.

        The ids are those of the library's ``encode`` without added special tokens.
        """
        ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def _build_byte_mask(*groups) -> np.ndarray:
    return np.isin(np.arange(256), [byte for group in groups for byte in group])


_LETTER = _build_byte_mask(range(0x41, 0x5B), range(0x61, 0x7B))
# The second bytes of the letters from U+00C0 to U+00FF, whose first byte is 0xC3.
_ACCENTED_LETTER_END = _build_byte_mask(set(range(0x80, 0xC0)) - {0x97, 0xB7})
_PRINTABLE = _build_byte_mask(range(0x21, 0x7F))
_PUNCTUATION = _build_byte_mask(b'!"#$%&()*+,-.')
# First bytes of UTF-8 characters that cannot be white space.
_WORD_START = _build_byte_mask(range(0x21, 0x7F), range(0xC3, 0xE1), range(0xE4, 0xF5))


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The byte positions that no token of a word-splitting tokenizer can span."""
    padded = np.concatenate([data, np.zeros(1, np.uint8)])
    is_cut = np.zeros(len(padded), bool)
    is_cut[offsets] = True
    places = np.flatnonzero(data <= ord("."))
    byte = data[places]
    before = padded[places - 1] * ~is_cut[places]
    after = padded[places + 1] * ~is_cut[places + 1]
    space_before_word = (byte == ord(" ")) & _WORD_START.take(after)
    after_accent = _ACCENTED_LETTER_END.take(before) & (padded[places - 2] == 0xC3)
    mark_after_word = _PUNCTUATION.take(byte) & (_LETTER.take(before) | after_accent)
    line_break = (byte == ord("\n")) & _PRINTABLE.take(before)
    is_cut[places[space_before_word | mark_after_word | line_break]] = True
    is_cut[places[line_break & _WORD_START.take(after)] + 1] = True
    return np.flatnonzero(is_cut)


class _CachingEncoder:
    """Cuts texts into pieces of about a word, and remembers a bounded number of their encodings.

    A plain word is spelled as the tokenizer would, letter by letter, and goes straight to its
    model. A tokenizer that encodes a probe differently in this way is given whole texts instead.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known: dict[bytes, bytes] = {}
        self._spelling = {
            ord(letter): self._spelled(letter) for letter in _LATIN_LETTERS
        }
        self._spelling[ord(" ")] = self._spelled(" a").removesuffix(self._spelled("a"))
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array(
            [_PROBE_TEXT, _LATIN_LETTERS, *(f"a {token} b{token}c" for token in added)]
        )
        in_pieces = self._encode_in_pieces(probe)
        whole = self._encode_whole(probe)
        self._pieces_are_safe = np.array_equal(in_pieces[0], whole[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._encode_in_pieces(texts)
            if self._pieces_are_safe
            else self._encode_whole(texts)
        )

    def _spelled(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if splitter is None
            else "".join(p for p, _ in splitter.pre_tokenize_str(text))
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(self._ids(text or ""), ID_TYPE) for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _encode_in_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_with_offsets(texts)
        cuts = _find_split_points(data, offsets)
        pieces = pack(data, cuts).dictionary_encode()
        # The way through numpy is ten times as fast as ``to_pylist``.
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            self._known.get(piece) or self._encode_piece(piece) for piece in distinct
        ]
        in_order = pa.array(encoded, pa.large_binary()).take(pieces.indices)
        ids, piece_offsets = flatten_with_offsets(in_order, ID_TYPE)
        return ids, piece_offsets[np.searchsorted(cuts, offsets)]

    def _encode_piece(self, piece: bytes) -> bytes:
        text = piece.decode(errors="replace")
        if _PLAIN_WORD.fullmatch(text):
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        else:
            ids = self._ids(text)
        encoded = struct.pack(f"<{len(ids)}I", *ids)
        if len(self._known) < _MAX_CACHED_PIECES:
            self._known[piece] = encoded
        return encoded


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)
