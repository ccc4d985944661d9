import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from logwright.llm import queries
from logwright.llm.packing import (
    Bm25,
    InvertedIndex,
    assemble_sequences,
    pack_documents,
)
from logwright.llm.tasks import lengths_to_offsets
from logwright.llm.tokens import Vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, make_document, documents, generate_text

TOPICS = [
    "cat dog horse cow pig goat",
    "red blue green pink black white",
    "one two six ten five nine",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(queries.PACKING_TOKENIZER, end_id=1)


def sequences_of(chunks: list, window: int) -> list[list]:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        *offsets, total = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == offsets and total <= window
    return list(sequences.values())


def generate_topic_text(seed: int) -> str:
    """Generate a 15-token text from the topic selected by ``seed``."""
    words = random.Random(seed).choices(TOPICS[seed % 3].split(), k=15)
    return "".join(f" {word}" for word in words)


def test_index_scores_match_bm25_formula():
    texts = [[0, 1, 1, 2], [1, 3], [4, 4, 4], [2, 2, 0, 3, 3, 3]]
    doc_freqs = np.array([20, 50, 7, 90, 1])
    bm25 = Bm25.of_corpus(doc_freqs, documents=100, tokens=500)

    def score_term(term, text):
        idf = math.log(1 + (100 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        return (
            idf
            * text.count(term)
            * 2.2
            / (text.count(term) + 1.2 * (0.25 + 0.75 * len(text) / 5))
        )

    index = InvertedIndex(
        np.concatenate(texts), lengths_to_offsets([len(text) for text in texts]), bm25
    )
    all_term_scores = [
        sum(score_term(term, text) for term in (0, 1, 2)) for text in texts
    ]
    assert index.scores(0, query_terms=9) == pytest.approx(all_term_scores)
    assert index.scores(0, query_terms=1) == pytest.approx(
        [score_term(2, text) for text in texts]
    )


def test_windows_are_filled_with_neighbours_of_seed_document(spark, vocabulary):
    docs = documents(spark, [generate_topic_text(i) for i in range(60)])
    sequences = sequences_of(pack_documents(docs, vocabulary, window=64).collect(), 64)
    assert len(sequences) == 15
    for seed, *neighbours in sequences:
        assert seed.relevance is None
        assert {chunk.doc_id % 3 for chunk in neighbours} == {seed.doc_id % 3}
        assert neighbours == sorted(neighbours, key=lambda chunk: -chunk.relevance)


def test_scores_include_both_rare_and_common_terms():
    rng = random.Random(1)
    texts = [
        [*rng.choices(range(9), k=6), *rng.choices(range(400), k=n)] for n in range(60)
    ]
    doc_freqs = np.bincount(
        [term for text in texts for term in set(text)], minlength=400
    )
    bm25 = Bm25.of_corpus(doc_freqs, len(texts), sum(map(len, texts)))

    def score(query, text):
        length_norm = 1.2 * (0.25 + 0.75 * len(text) / bm25.average_length)
        return sum(
            bm25.idf[t] * 2.2 * text.count(t) / (text.count(t) + length_norm)
            for t in set(query)
        )

    index = InvertedIndex(
        np.concatenate(texts), lengths_to_offsets([len(text) for text in texts]), bm25
    )
    for i, query in enumerate(texts):
        assert index.scores(i) == pytest.approx([score(query, text) for text in texts])


def test_retrieves_neighbour_sharing_only_low_weight_terms(spark, vocabulary):
    seed_text = f" {' '.join(TOPICS)}" * 2 + " river lake"
    docs = documents(spark, [seed_text, " table chair", " river lake"])
    (sequence,) = sequences_of(
        pack_documents(docs, vocabulary, window=64).collect(), 64
    )
    assert [chunk.doc_id for chunk in sequence] == [0, 2, 1]


def test_duplicates_do_not_share_a_window(spark, vocabulary):
    docs = documents(spark, [generate_topic_text(i % 3) for i in range(9)])
    for sequence in sequences_of(
        pack_documents(docs, vocabulary, window=48).collect(), 48
    ):
        assert sorted(chunk.doc_id % 3 for chunk in sequence) == [0, 1, 2]


def test_duplicate_rows_do_not_skew_shards(spark, vocabulary):
    docs = spark.range(4000).selectExpr(
        "7 AS doc_id", f"'{generate_topic_text(0)}' AS text"
    )
    chunks = pack_documents(docs, vocabulary, window=64, shard_tokens=6400).collect()
    shard_sizes = Counter(chunk.sequence_id >> 32 for chunk in chunks)
    assert (
        len(chunks) == 4000
        and len(shard_sizes) == 10
        and max(shard_sizes.values()) < 500
    )


def test_edge_cases_are_packed_and_assembled_without_token_loss(
    odd_docs, no_docs, vocabulary
):
    packed_df = pack_documents(odd_docs, vocabulary, window=100, shard_tokens=5000)
    chunks = packed_df.collect()
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encoded = (
        (row.doc_id, tokenizer.encode(row.text or "").ids + [1])
        for row in EDGE_CASE_ROWS
    )
    assert Counter(
        (chunk.doc_id, chunk.doc_tokens, pos, token)
        for chunk in chunks
        for pos, token in enumerate(
            np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start
        )
    ) == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    assembled = (
        assemble_sequences(packed_df, window=100, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    for row, sequence in zip(assembled, sequences_of(chunks, 100), strict=True):
        padding = b"\x09\0\0\0" * (100 - sum(row.lengths))
        assert row.ids == b"".join(chunk.ids for chunk in sequence) + padding
    assert pack_documents(no_docs, vocabulary).isEmpty()


def test_query_covers_every_token_with_minimal_padding(
    spark, sample_dir, sample, vocabulary
):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    ids = {
        row.doc_id: np.array(tokenizer.encode(row.text).ids + [1], "<u4")
        for row in sample
    }
    chunks = (
        queries.retrieval_packing(spark, sample_dir)
        .orderBy("doc_id", "start")
        .collect()
    )
    offsets = Counter()
    for chunk in chunks:
        assert chunk.start == offsets[chunk.doc_id]
        offsets[chunk.doc_id] += chunk.length
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][chunk.start : offsets[chunk.doc_id]]
        )
    assert offsets == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert len(sequences_of(chunks, 2048)) == math.ceil(offsets.total() / 2048)


def test_duplicate_documents_can_be_reassembled_by_row_id(spark, vocabulary):
    duplicate_docs = documents(spark, [make_document(7, generate_text(1, 101))] * 3)
    reassembled = defaultdict(bytes)
    for chunk in (
        pack_documents(duplicate_docs, vocabulary, window=64).orderBy("start").collect()
    ):
        reassembled[chunk.row_id] += chunk.ids
    assert len(reassembled) == 3 and len(set(reassembled.values())) == 1


def test_many_empty_documents_do_not_skew_shards(spark, vocabulary):
    docs = spark.range(120_000).selectExpr("id AS doc_id", "'' AS text")
    shards_df = pack_documents(docs, vocabulary).selectExpr(
        "shiftright(sequence_id, 32) AS shard"
    )
    shard_sizes = [size for _, size in shards_df.groupBy("shard").count().collect()]
    assert sum(shard_sizes) == 120_000 and max(shard_sizes) < 40_000
