import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logwright.llm import queries, tokens
from logwright.llm.range_coder import CorruptBlock, decode_block, encode_block
from logwright.llm.token_files import read_token_files, write_token_files
from logwright.llm.tokens import Vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows

FRAGMENTS = [
    *" \n\t\r.,!'\"-*aAsz7éÉΣİ字🙂\u00a0\u0085\u0301\u0338\u1680\u2003\u3000\x00\x1c<=",
    *("'s", "'ll", "  ", "\n\n", "<|endoftext|>", *"×÷ßſÿĲŉªµ"),
]


def assert_matches_reference_tokenizer(vocabulary: Vocabulary, examples: int) -> None:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    text_strategy = (
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
    )

    @settings(max_examples=examples, deadline=None)
    @given(st.lists(text_strategy, min_size=1, max_size=8))
    def check(texts):
        ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    check()


def test_piecewise_encoding_matches_reference_tokenizer(vocabulary):
    assert tokens._get_encoder(vocabulary.definition)._pieces_are_safe
    assert_matches_reference_tokenizer(vocabulary, examples=500)


def test_falls_back_to_full_text_when_piecewise_encoding_is_unsafe():
    base_vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=1)
    definition = json.loads(base_vocabulary.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert_matches_reference_tokenizer(
        Vocabulary(json.dumps(definition), base_vocabulary.size, 1), examples=30
    )


@pytest.mark.parametrize("count", [0, 1, 2, 511, 512, 513, 70_001])
@pytest.mark.parametrize("size", [1, 2, 49_408, 1 << 20])
def test_blocks_round_trip(count, size):
    rng = np.random.default_rng(count)
    for ids in rng.integers(size, size=count), size - rng.zipf(1.3, count).clip(
        max=size
    ):
        assert np.array_equal(decode_block(encode_block(ids, size)), ids)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)

    def measure_bits_per_id(ids):
        return 8 * len(encode_block(ids, 50_000)) / len(ids)

    order0_ids = rng.integers(16, size=200_000)
    order1_ids = np.tile(rng.permutation(1000), 200)
    # Each ID has many successors here, but nearly every bigram has only one.
    order2_ids = np.tile(rng.integers(128, size=2000), 100)
    # Unigram frequencies alone would need 4, 10 and 7 bits per ID, respectively.
    assert measure_bits_per_id(order0_ids) < 4.5
    assert measure_bits_per_id(order1_ids) < 1
    assert measure_bits_per_id(order2_ids) < 2


def test_detects_corruption_in_any_byte():
    block = encode_block(np.arange(40), 64)
    for pos in range(len(block)):
        # Flip one bit to deliberately corrupt the block.
        with pytest.raises(CorruptBlock):
            decode_block(block[:pos] + bytes([block[pos] ^ 4]) + block[pos + 1 :])
    with pytest.raises(ValueError):
        encode_block(np.array([64]), 64)


def test_edge_cases_round_trip_across_multiple_blocks(
    spark, odd_docs, vocabulary, tmp_path
):
    write_token_files(odd_docs, str(tmp_path / "ids"), vocabulary, block_bytes=500)
    rows = read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = (
        (row.doc_id, tokenizer.encode(row.text or "").ids + [1])
        for row in EDGE_CASE_ROWS
    )
    actual = ((row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows)
    assert sort_rows(actual) == sort_rows(expected)
    non_null_doc_ids = sorted(
        row.doc_id for row in EDGE_CASE_ROWS if row.doc_id is not None
    )
    assert [row.doc_id for row in rows] == [*non_null_doc_ids, None, None]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    blocks = pq.read_table(tmp_path / "ids")["block"].to_pylist()
    assert len(blocks) > 4
    assert sum(len(decode_block(block)) for block in blocks) == sum(
        row.n_tokens for row in rows
    )


def test_empty_corpus_round_trips(spark, no_docs, vocabulary, tmp_path):
    write_token_files(no_docs, str(tmp_path / "ids"), vocabulary)
    assert read_token_files(spark, str(tmp_path / "ids")).isEmpty()


def test_query_matches_reference_tokenizer(spark, sample_dir, sample):
    tokenizer = Tokenizer.from_str(
        Vocabulary.load(queries.STORAGE_TOKENIZER, 1).definition
    )
    encoded = [np.array(tokenizer.encode(row.text).ids + [1], "<u4") for row in sample]
    starts = accumulate(map(len, encoded), initial=0)
    expected = zip(
        (row.doc_id for row in sample),
        starts,
        map(len, encoded),
        map(zlib.crc32, encoded),
    )
    result = queries.token_files(spark, sample_dir)
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sort_rows(result) == sort_rows(expected)
