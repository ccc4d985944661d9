import random
import re

import numpy as np
import pytest
import xxhash

from logwright.llm import byte_index, queries
from logwright.llm.byte_index import find_near_duplicate_edges
from logwright.llm.simhash import drop_near_duplicates, simhash_groups
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, split_words


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, 42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_near_pairs(fingerprints: set[int], max_distance: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def find_connected_components(
    fingerprints: set[int], edges: set[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {value: frozenset([value]) for value in fingerprints}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force(rows: list) -> list[tuple]:
    doc_fingerprints = [(row.doc_id, reference_simhash(row.text)) for row in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_near_pairs(fingerprints, 4)
    )

    def get_min_doc_id(component):
        return min(
            (
                doc_id
                for doc_id, value in doc_fingerprints
                if value in component and doc_id is not None
            ),
            default=None,
        )

    return sort_rows(
        (doc_id, f"{value:016x}", get_min_doc_id(components[value]))
        for doc_id, value in doc_fingerprints
    )


@pytest.mark.parametrize(
    "distance, short_list", [(4, 16), (4, 1), (4, 0.001), (4, 0), (0, 0), (7, 16)]
)
def test_components_match_all_pairs_search_at_every_key_width(
    spark, monkeypatch, distance, short_list
):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(20)]
    while len(values) < 500:
        byte_positions = rng.sample(range(8), rng.randint(1, 8))
        values.append(
            rng.choice(values)
            ^ sum(1 << 8 * pos + rng.randrange(8) for pos in byte_positions)
        )
    fingerprints = {value - 2**63 for value in values}
    monkeypatch.setattr(byte_index, "_SHORT_LIST", short_list)
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint LONG")
    edges = set(
        map(tuple, find_near_duplicate_edges(df, distance, chunk_size=6).collect())
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    fingerprints = {1 << a | 1 << b for a in range(63) for b in range(63)}
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint LONG")
    edges = find_near_duplicate_edges(df, 4).collect()
    assert len(edges) < 10 * len(fingerprints)
    assert len(set(find_connected_components(fingerprints, set(edges)).values())) == 1


def generate_near_duplicate_fingerprints(
    seed: int, count: int, noise: float
) -> set[int]:
    """Simulate SimHashes of one text's near-duplicates; bits with near-zero sums flip most often."""
    rng = np.random.default_rng(seed)
    bit_sums = rng.normal(size=64) + noise * rng.normal(size=(count, 64))
    return set(np.packbits(bit_sums > 0, axis=1).view(np.int64).ravel().tolist())


def test_long_posting_lists_preserve_connectivity_of_outliers_and_secondary_clusters(
    spark,
):
    values = (
        generate_near_duplicate_fingerprints(1, 900, 0.3)
        | generate_near_duplicate_fingerprints(2, 500, 0.15)
        | generate_near_duplicate_fingerprints(3, 100, 9)
    )
    fingerprints = {value | 0xFF for value in values}
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint LONG")
    edges = set(map(tuple, find_near_duplicate_edges(df, 4, chunk_size=32).collect()))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_pairs(fingerprints, 4)
    )


def test_comparison_count_scales_roughly_linearly_with_cluster_size(spark, monkeypatch):
    original_tiles = byte_index._tiles
    comparison_counts = []

    def tiles_spy(*args):
        tiles = original_tiles(*args)
        n_pairs = tiles.selectExpr(
            "sum(size(seekers) * (size(core) + size(others)))"
        ).first()[0]
        comparison_counts.append(n_pairs or 0)
        return tiles

    def measure_comparisons_per_fingerprint(fingerprints: set[int]) -> float:
        comparison_counts.clear()
        df = spark.createDataFrame(
            [(value,) for value in fingerprints], "fingerprint LONG"
        )
        find_near_duplicate_edges(df, 4, chunk_size=128)
        return sum(comparison_counts) / len(fingerprints)

    monkeypatch.setattr(byte_index, "_tiles", tiles_spy)
    small_cluster = generate_near_duplicate_fingerprints(1, 10_000, 0.15)
    large_cluster = generate_near_duplicate_fingerprints(1, 150_000, 0.15)
    assert len(large_cluster) > 5 * len(small_cluster)
    assert measure_comparisons_per_fingerprint(
        large_cluster
    ) < 2 * measure_comparisons_per_fingerprint(small_cluster)


def test_query_matches_brute_force(spark, sample_dir, sample):
    assert sort_rows(queries.simhash_dedup(spark, sample_dir)) == brute_force(sample)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = simhash_groups(odd_docs).collect()
    actual = (
        (row.doc_id, f"{row.fingerprint % 2**64:016x}", row.component_id)
        for row in rows
    )
    assert sort_rows(actual) == brute_force(EDGE_CASE_ROWS)
    assert simhash_groups(no_docs).isEmpty()


def test_dedup_keeps_one_original_row_per_component(odd_docs):
    deduped_rows = drop_near_duplicates(odd_docs).collect()
    assert set(deduped_rows) <= set(odd_docs.collect())
    representatives = {
        (doc_id, value)
        for doc_id, value, component_id in brute_force(EDGE_CASE_ROWS)
        if doc_id == component_id
    }
    actual = (
        (row.doc_id, f"{reference_simhash(row.text):016x}") for row in deduped_rows
    )
    assert sort_rows(actual) == sort_rows(representatives)
