"""Remove long word sequences that occur more than once in the corpus.

Documents are packed into compressed blocks, so a word's address is its block and its place there.
Two rounds of counting then narrow down which windows repeat:

1. ``recompression`` gives each window an anchor symbol that equal windows share, and neighbouring
   windows mostly have the same one. An anchor that occurs once clears all of its windows.
2. The windows of shared anchors are verified by 96-bit digests of their words. A digest that occurs
   once clears its window.

Both rounds are plain aggregations that report only the keys seen once. So a passage that millions
of documents share is one partial count per task, and is never joined or gathered.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from logwright.llm.corpus import doc_id, text_bytes
from logwright.llm.recompression import select_anchors, hash_windows
from logwright.llm.tasks import (
    Batches,
    rebatch_by_size,
    map_batches,
    lengths_to_offsets,
    pack,
    concat_ranges,
    find_run_starts,
    flatten_with_offsets,
)
from logwright.workspace import materialize


def dedup_substrings(
    docs: DataFrame, window: int = 35, block_bytes: int = 1 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text``.

    A word is removed if it belongs to a sequence of ``window`` words that also occurs at another
    position, in the same document or a different one. Duplicates are detected on the original
    input, and all occurrences are removed. Each word is removed with its trailing whitespace. Other
    line breaks and indentation are preserved, so a text without duplicates is returned unchanged.

    Null texts are treated as empty. Ids are not used for matching, so they may be null, and a
    duplicate row is treated like any other duplicate text.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")

    def find_anchors(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            yield _WordBlock(row, window).anchor_stretches()

    def hash_candidates(blocks: pa.Table, unique_spans: pa.Table) -> pa.Table:
        return _WordBlock(blocks.to_struct_array()[0], window).suspect_digests(
            unique_spans
        )

    def remove_duplicates(blocks: pa.Table, unique_spans: pa.Table) -> pa.Table:
        return _WordBlock(blocks.to_struct_array()[0], window).without_repeats(
            unique_spans
        )

    blocks = _build_blocks(docs, block_bytes)

    def cogroup_with_blocks(unique_spans: DataFrame):
        return blocks.groupBy("block").cogroup(unique_spans.groupBy("block"))

    span_schema = "block LONG, first INT, windows INT"
    unique_anchor_spans = _filter_unique_spans(
        map_batches(blocks, find_anchors, f"name LONG, {span_schema}"), "name"
    )
    digests = cogroup_with_blocks(unique_anchor_spans).applyInArrow(
        hash_candidates, f"digest LONG, check INT, {span_schema}"
    )
    unique_spans = unique_anchor_spans.union(
        _filter_unique_spans(digests, "digest", "check")
    )
    schema = "doc_id LONG, n_words LONG, n_removed LONG, text BINARY"
    deduplicated = cogroup_with_blocks(unique_spans).applyInArrow(
        remove_duplicates, schema
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def _build_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Pack whole documents into compressed Arrow streams, checkpointed to keep block ids stable."""

    def compress_documents(batches: Batches) -> Batches:
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 5), use_threads=False
        )
        for batch in rebatch_by_size(batches, "text", block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({"documents": [sink.getvalue().to_pybytes()]})

    packed = map_batches(
        docs.select(doc_id(), text_bytes()), compress_documents, "documents BINARY"
    )
    return materialize(packed.withColumn("block", monotonically_increasing_id()))


def _filter_unique_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Return the window spans whose key occurs exactly once."""
    span_columns = ["block", "first", "windows"]
    key_counts = spans.groupBy(*keys).agg(
        count("*").alias("uses"), *(F.min(name).alias(name) for name in span_columns)
    )
    return key_counts.filter("uses = 1").select(*span_columns)


def _word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each word in the concatenated texts."""
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    follows_boundary = np.append(True, is_space)
    follows_boundary[text_starts] = True
    return np.flatnonzero(follows_boundary[:-1] & ~is_space)


class _WordBlock:
    """A block's words as a flat sequence. Windows are indexed by their first word's position."""

    def __init__(self, row: pa.StructScalar, window: int):
        documents = pa.ipc.open_stream(row["documents"].as_buffer()).read_next_batch()
        self._number = row["block"].as_py()
        self._window = window
        self._doc_ids = documents["doc_id"]
        self._texts = documents["text"]
        self._bytes, self._text_starts = flatten_with_offsets(self._texts)
        self._word_starts = _word_starts(self._bytes, self._text_starts)
        self._offsets = np.searchsorted(self._word_starts, self._text_starts)

    def anchor_stretches(self) -> pa.RecordBatch:
        """Return one row per span of consecutive windows with the same anchor."""
        positions = self._windows()
        anchor_indices, symbols = (
            select_anchors(self._hashes(), self._window)
            if len(positions)
            else [positions] * 2
        )
        anchor_indices = anchor_indices[positions]
        span_starts = np.union1d(
            find_run_starts(anchor_indices),
            find_run_starts(positions - np.arange(len(positions))),
        )
        keys = {"name": symbols[anchor_indices[span_starts]].view(np.int64)}
        window_counts = np.diff(span_starts, append=len(positions))
        return pa.record_batch(
            keys | self._stretches(positions[span_starts], window_counts)
        )

    def suspect_digests(self, unique_spans: pa.Table) -> pa.Table:
        """Return one digest row per window not yet known to be unique."""
        positions = self._windows(unique_spans)
        hashes = self._hashes()
        keys = {
            "digest": hash_windows(hashes, self._window)[positions].view(np.int64),
            "check": hash_windows(hashes.byteswap(), self._window)[positions].astype(
                np.int32
            ),
        }
        return pa.table(keys | self._stretches(positions, np.ones_like(positions)))

    def without_repeats(self, unique_spans: pa.Table) -> pa.Table:
        """Return the documents without the words of any window outside ``unique_spans``."""
        duplicate_starts = self._windows(unique_spans)
        coverage_deltas = np.zeros(self._offsets[-1] + 1, np.int32)
        coverage_deltas[duplicate_starts] += 1
        coverage_deltas[duplicate_starts + self._window] -= 1
        removed_words = np.flatnonzero(np.cumsum(coverage_deltas[:-1]))
        removed_offsets = np.searchsorted(removed_words, self._offsets)
        starts = self._word_starts[removed_words]
        next_starts = np.append(self._word_starts, len(self._bytes))[removed_words + 1]
        text_ends = np.repeat(self._text_starts[1:], np.diff(removed_offsets))
        lengths = np.minimum(next_starts, text_ends) - starts
        remaining_bytes = np.delete(self._bytes, concat_ranges(starts, lengths))
        documents = {
            "doc_id": self._doc_ids,
            "n_words": np.diff(self._offsets),
            "n_removed": np.diff(removed_offsets),
            "text": pack(
                remaining_bytes,
                self._text_starts - lengths_to_offsets(lengths)[removed_offsets],
            ),
        }
        return pa.table(documents)

    def _hashes(self) -> np.ndarray:
        words = chain.from_iterable(map(bytes.split, self._texts.to_pylist()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, self._offsets[-1]
        )

    def _windows(self, unique_spans: pa.Table | None = None) -> np.ndarray:
        """Return the positions of windows that fit in one document, excluding ``unique_spans``."""
        counts = np.maximum(np.diff(self._offsets) - self._window + 1, 0)
        is_candidate = np.zeros(self._offsets[-1], bool)
        is_candidate[concat_ranges(self._offsets[:-1], counts)] = True
        if unique_spans is not None:
            is_candidate[
                concat_ranges(
                    unique_spans["first"].to_numpy(), unique_spans["windows"].to_numpy()
                )
            ] = False
        return np.flatnonzero(is_candidate)

    def _stretches(
        self, starts: np.ndarray, window_counts: np.ndarray
    ) -> dict[str, np.ndarray]:
        return {
            "block": np.full(len(starts), self._number),
            "first": starts.astype(np.int32),
            "windows": window_counts.astype(np.int32),
        }
