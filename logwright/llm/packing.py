"""Pack documents into training sequences so that related documents share a context window.

Documents are partitioned into shards of a fixed token count by a MinHash of their terms, which
tends to co-locate similar documents. Each shard builds a BM25 inverted index using corpus-wide
statistics. A window's seed document queries the index, and the top-scoring unused neighbours fill
the window. The neighbour that overflows is split and its remainder seeds the next window, so only
the last window of a shard is padded.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
)

from logwright.llm.corpus import doc_id, hash_to_uniform, text_or_empty
from logwright.llm.skew import get_shuffle_partitions
from logwright.llm.tasks import (
    Batches,
    rebatch_by_size,
    map_batches,
    lengths_to_offsets,
    pack,
    find_run_starts,
    mix_bits,
    flatten_with_offsets,
)
from logwright.llm.tokens import ID_TYPE, Vocabulary
from logwright.workspace import materialize

_BATCH_BYTES = 2 << 20
# Neighbour selection scans the whole shard, so limit how many small documents a shard can hold.
_SHARD_DOCUMENTS = 1 << 15
# Terms in at least this fraction of a shard's documents sum faster as dense rows than as postings.
_COMMON_SHARE = 1 / 8
_PIECE_SCHEMA = (
    "doc_id LONG, start LONG, length LONG, ids BINARY, doc_tokens LONG, sequence_id LONG, "
    "offset LONG, relevance DOUBLE, row_id LONG"
)


@dataclass(frozen=True)
class Bm25:
    """Corpus statistics and standard parameters for BM25. Terms are token ids."""

    idf: np.ndarray
    average_length: float
    saturation: float = 1.2
    length_weight: float = 0.75

    @classmethod
    def of_corpus(cls, doc_freqs: np.ndarray, documents: int, tokens: int) -> "Bm25":
        """Build from per-term document frequencies and the corpus's document and token counts."""
        idf = np.log1p((documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf, tokens / max(documents, 1))


class InvertedIndex:
    """Maps each term to the documents in a shard that contain it, with their BM25 weights."""

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, bm25: Bm25):
        self._ids = ids
        self._offsets = offsets
        self._idf = bm25.idf
        terms, self._documents, term_freqs = _build_postings(ids, offsets)
        relative_lengths = np.diff(offsets) / bm25.average_length
        length_norm = bm25.saturation * (
            1 + bm25.length_weight * (relative_lengths - 1)
        )
        scaled_idf = (bm25.idf * (bm25.saturation + 1)).take(terms)
        self._weights = (
            scaled_idf * term_freqs / (term_freqs + length_norm.take(self._documents))
        )
        self._sizes = np.bincount(terms, minlength=len(bm25.idf))
        self._starts = lengths_to_offsets(self._sizes)
        self._is_common = self._sizes >= _COMMON_SHARE * len(relative_lengths)
        common_terms = np.flatnonzero(self._is_common).tolist()
        self._rows = {
            term: self._sum_of_lists(np.array([term])) for term in common_terms
        }

    def scores(self, seed_doc: int, query_terms: int | None = None) -> np.ndarray:
        """Score every document against the terms of ``seed_doc``.

        If ``query_terms`` is set, use only that many terms with the highest TF-IDF.
        """
        ids = np.sort(self._ids[self._offsets[seed_doc] : self._offsets[seed_doc + 1]])
        run_starts = find_run_starts(ids)
        terms = ids[run_starts].astype(np.intp)
        if query_terms is not None and len(terms) > query_terms:
            tf_idf = np.diff(run_starts, append=len(ids)) * self._idf[terms]
            terms = terms[np.argpartition(-tf_idf, query_terms)[:query_terms]]
        is_common = self._is_common[terms]
        scores = self._sum_of_lists(terms[~is_common])
        for term in terms[is_common].tolist():
            scores += self._rows[term]
        return scores

    def _sum_of_lists(self, terms: np.ndarray) -> np.ndarray:
        sizes = self._sizes[terms]
        postings = np.repeat(self._starts[terms + 1] - sizes.cumsum(), sizes)
        postings += np.arange(len(postings))
        documents = self._documents.take(postings)
        weights = self._weights.take(postings)
        # Cast because bincount returns integers when there are no postings.
        return np.bincount(documents, weights, len(self._offsets) - 1).astype(
            float, copy=False
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 2048,
    shard_tokens: int = 2_000_000,
    query_terms: int | None = None,
) -> DataFrame:
    """Pack documents and return one row per piece. Each token belongs to exactly one piece.

    A piece has its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``,
    its ``ids`` as little-endian unsigned 32-bit integers, and its ``offset`` in the sequence
    ``sequence_id``. ``relevance`` is its score against that sequence's seed document, or null for
    the seed itself. Pieces from one input row share a ``row_id``, which distinguishes duplicate
    documents. A seed queries with all its terms, or with the top ``query_terms`` by TF-IDF if set.

    A null or empty text is encoded as just the end token. Every row is packed, including rows with
    null or duplicate ids. Ties go to the smaller id. Exact duplicates of a document already in the
    window are selected last, to avoid training on it twice in one context. Shard assignment may
    depend on how the input is partitioned.
    """
    storage_dtype = np.min_scalar_type(vocabulary.size - 1)
    encoded = _encode_documents(docs, vocabulary, storage_dtype)
    min_doc_size = shard_tokens // _SHARD_DOCUMENTS
    doc_freqs, topic_tokens, topic_sizes = _compute_term_statistics(
        encoded, vocabulary.size, storage_dtype, min_doc_size
    )
    bm25 = Bm25.of_corpus(doc_freqs, doc_freqs[vocabulary.end_id], topic_tokens.sum())

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        ids, offsets = flatten_with_offsets(shard["ids"], storage_dtype)
        order, scores = zip(*_greedy_order(ids, offsets, bm25, window, query_terms))
        ordered_docs = shard.take(np.array(order)).append_column(
            "score", pa.array(scores, pa.float64())
        )
        return _split_into_windows(
            ordered_docs, storage_dtype, window, first_id=key[0].as_py() << 32
        )

    sharded = _assign_shards(encoded, topic_sizes, shard_tokens)
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its padded ``ids`` and its piece ``lengths`` for masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated,
        window * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    lengths = col("pieces.length")
    return sequences.select(
        "sequence_id", padded.alias("ids"), lengths.alias("lengths")
    )


def _build_postings(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (term, document) pairs and their counts, as parallel arrays."""
    num_docs = len(offsets) - 1
    doc_bits = num_docs.bit_length()
    key_dtype = np.promote_types(
        np.min_scalar_type(int(ids.max()) + 1 << doc_bits), np.uint32
    )
    keys = ids.astype(key_dtype) << doc_bits
    keys |= np.repeat(np.arange(num_docs, dtype=key_dtype), np.diff(offsets))
    keys.sort()
    run_starts = find_run_starts(keys)
    pairs = keys[run_starts].astype(np.intp)
    return (
        pairs >> doc_bits,
        pairs & (1 << doc_bits) - 1,
        np.diff(run_starts, append=len(keys)),
    )


def _encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, storage_dtype: np.dtype
) -> DataFrame:
    """Return each document's token ``ids``, MinHash ``topic`` and uniform random ``draw``."""

    def encode(batches: Batches) -> Batches:
        ranks = np.argsort(mix_bits(np.arange(1, vocabulary.size + 1, dtype=np.uint64)))
        ranks = ranks.astype(np.int32)
        ranks[vocabulary.end_id] = vocabulary.size - 1
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            ids, offsets = vocabulary.encode(batch["text"])
            topics = np.minimum.reduceat(ranks.take(ids), offsets[:-1])
            packed_ids = pack(ids.astype(storage_dtype), offsets)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": packed_ids, "topic": topics}
            )

    texts = docs.select(doc_id(), text_or_empty())
    encoded = map_batches(texts, encode, "doc_id LONG, ids BINARY, topic INT")
    return materialize(
        encoded.withColumn("draw", hash_to_uniform(monotonically_increasing_id()))
    )


def _compute_term_statistics(
    encoded: DataFrame, vocab_size: int, storage_dtype: np.dtype, min_doc_size: int
) -> np.ndarray:
    """Return the document frequency per term, token count per topic and size per topic.

    The result has shape ``(3, vocab_size)``. Topic sizes are used for sharding, with each document
    contributing the larger of its token count and ``min_doc_size``.
    """

    def compute_partial_stats(batches: Batches) -> Batches:
        doc_freqs, topic_tokens, topic_sizes = counts = np.zeros(
            (3, vocab_size), np.int64
        )
        for batch in rebatch_by_size(batches, "ids", _BATCH_BYTES):
            ids, offsets = flatten_with_offsets(batch["ids"], storage_dtype)
            doc_freqs += np.bincount(
                _build_postings(ids, offsets)[0], minlength=vocab_size
            )
            topics = batch["topic"].to_numpy()
            lengths = np.diff(offsets)
            np.add.at(topic_tokens, topics, lengths)
            np.add.at(topic_sizes, topics, np.maximum(lengths, min_doc_size))
        nonzero = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [nonzero, *counts[:, nonzero]], ["entry", "documents", "tokens", "room"]
        )

    schema = "entry LONG, documents LONG, tokens LONG, room LONG"
    partial_stats = map_batches(
        encoded.select("ids", "topic"), compute_partial_stats, schema
    )
    entries, *totals = (
        partial_stats.groupBy("entry")
        .sum("documents", "tokens", "room")
        .toArrow()
        .columns
    )
    statistics = np.zeros((3, vocab_size), np.int64)
    statistics[:, entries.to_numpy()] = [total.to_numpy() for total in totals]
    return statistics


def _assign_shards(
    encoded: DataFrame, topic_sizes: np.ndarray, shard_tokens: int
) -> DataFrame:
    """Range-partition documents evenly by cumulative topic size, so large topics span shards."""
    topic_ids = np.flatnonzero(topic_sizes)
    topic_ranges = {
        "topic": topic_ids,
        "first": lengths_to_offsets(topic_sizes)[topic_ids],
        "size": topic_sizes[topic_ids],
    }
    # Safe to broadcast: the number of topics is bounded by the vocabulary size.
    topics = broadcast(encoded.sparkSession.createDataFrame(pa.table(topic_ranges)))
    position = col("first") + col("draw") * col("size")
    shard = floor(position / shard_tokens).cast("int").alias("shard")
    sharded = encoded.join(topics, "topic").select(shard, "doc_id", "ids")
    # Assign shards to tasks round-robin; hash partitioning would heavily skew the load.
    return sharded.repartitionById(get_shuffle_partitions(encoded), "shard")


def _greedy_order(
    ids: np.ndarray,
    offsets: np.ndarray,
    bm25: Bm25,
    window: int,
    query_terms: int | None,
) -> Iterator[tuple[int, float]]:
    """Yield the index and score of each document in a shard, in packing order."""
    index = InvertedIndex(ids, offsets, bm25)
    lengths = np.diff(offsets).tolist()
    digests = np.array(
        [zlib.crc32(document) for document in np.split(ids, offsets[1:-1])]
    )
    is_packed = np.zeros(len(lengths), bool)
    window_offset, scores, seed_doc = 0, None, None
    for _ in lengths:
        if window_offset == 0:
            next_doc, score = int(is_packed.argmin()), 0.0
        else:
            if scores is None:
                scores = index.scores(seed_doc, query_terms)
                priority = np.where(
                    is_packed,
                    -2.0,
                    np.where(digests == digests[seed_doc], -1.0, scores),
                )
            next_doc = int(priority.argmax())
            score = scores[next_doc]
            np.minimum(priority, -1.0, out=priority, where=digests == digests[next_doc])
            priority[next_doc] = -2.0
        yield next_doc, score
        is_packed[next_doc] = True
        if window_offset == 0 or window_offset + lengths[next_doc] >= window:
            seed_doc, scores = next_doc, None
        window_offset = (window_offset + lengths[next_doc]) % window


def _split_into_windows(
    ordered_docs: pa.Table, storage_dtype: np.dtype, window: int, first_id: int
) -> pa.Table:
    ids, offsets = flatten_with_offsets(ordered_docs["ids"], storage_dtype)
    boundaries = np.union1d(offsets, np.arange(0, len(ids), window))
    starts = boundaries[:-1]
    doc_idx = np.searchsorted(offsets, starts, side="right") - 1
    pieces = {
        "doc_id": ordered_docs["doc_id"].take(doc_idx),
        "start": starts - offsets[doc_idx],
        "length": np.diff(boundaries),
        "ids": pack(ids.astype(ID_TYPE), boundaries),
        "doc_tokens": np.diff(offsets)[doc_idx],
        "sequence_id": first_id + starts // window,
        "offset": starts % window,
        "relevance": pa.array(
            ordered_docs["score"].to_numpy()[doc_idx], mask=starts % window == 0
        ),
        "row_id": first_id + doc_idx,
    }
    return pa.table(pieces)
