"""Connect 64-bit fingerprints within a small Hamming distance using an inverted byte index.

Fingerprints that differ in at most d bits match in at least 8 - d of their eight bytes. Each
posting list holds the fingerprints that have given bytes at given positions. Within a list, pairs
with at least 8 - d matching bytes become candidates and are verified by Hamming distance. Each task
emits only a spanning forest of its edges, so duplicate clusters are never expanded into all pairs.

A long posting list is usually dominated by one near-duplicate cluster. Its ``core`` is the members
known to be connected to one anchor; the rest are probes (the ``seekers`` column). Each pass
compares the probes with the next, larger range of the list, and adds those that connect to the core
to it. A pair is skipped only if both members are in the core, which preserves connectivity, and
only probes that stay outside the core are compared with the entire list.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    xxhash64,
)

from logwright.llm.corpus import index_range
from logwright.llm.skew import join_lookup
from logwright.llm.tasks import (
    Batches,
    rebatch_by_size,
    map_batches,
    lengths_to_offsets,
)
from logwright.workspace import materialize

_BYTES = 8
# Average posting list length above which the index key is widened by one byte.
_SHORT_LIST = 16
_MEMBERS_AT_ONCE = 1 << 16
# Factor by which each pass extends the scanned range of a long posting list.
_PASS_GROWTH = 8


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, chunk_size: int = 512
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct near-duplicate ``fingerprint`` values.

    The edges form the same connected components as the full set of near-duplicate pairs. Posting
    lists longer than ``chunk_size`` are split into chunks of about that size, and no task collects
    more than two chunks into one row.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError(
            f"byte matches are guaranteed only for distances below {_BYTES}"
        )
    masks = lit(_build_key_masks(fingerprints.count(), max_distance)).cast(
        "array<long>"
    )
    postings = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    key = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("key")
    postings = postings.select("fingerprint", key)
    num_chunks = ceil(count("*") / chunk_size).cast("int").alias("chunks")
    long_lists = materialize(
        postings.groupBy("key").agg(num_chunks).filter("chunks > 1")
    )
    max_chunks = long_lists.agg(F.max("chunks")).first()[0]
    if max_chunks is None:
        return _find_short_list_edges(postings, max_distance)
    sized_postings = join_lookup(postings, long_lists, "key", spread_by=["fingerprint"])
    short_list_edges = _find_short_list_edges(
        sized_postings.filter("chunks IS NULL"), max_distance
    )
    long_list_edges = _find_long_list_edges(
        sized_postings.filter("chunks > 1"), max_chunks, max_distance, chunk_size
    )
    return reduce(DataFrame.union, long_list_edges, short_list_edges)


def _build_key_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks that select the byte positions of each index key.

    With single-byte keys, each posting list holds 1/256 of the corpus, so larger corpora use
    multi-byte keys. A pair within distance d has w matching bytes among its first d + w, so no
    pair is missed.
    """
    width = 1
    while width < _BYTES - max_distance and num_fingerprints > _SHORT_LIST * 256**width:
        width += 1
    position_sets = combinations(range(max_distance + width), width)
    masks = [
        sum(0xFF << 8 * position for position in positions)
        for positions in position_sets
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_short_list_edges(postings: DataFrame, max_distance: int) -> DataFrame:
    def find_edges(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "members", _MEMBERS_AT_ONCE):
            yield _find_edges_within_lists(batch["members"], max_distance)

    posting_lists = postings.groupBy("key").agg(
        collect_list("fingerprint").alias("members")
    )
    return map_batches(
        posting_lists.filter("size(members) > 1").select("members"),
        find_edges,
        "a LONG, b LONG",
    )


def _find_long_list_edges(
    postings: DataFrame, max_chunks: int, max_distance: int, chunk_size: int
) -> Iterator[DataFrame]:
    """Yield the edges found in each pass over the long posting lists."""

    def find_edges(batches: Batches) -> Batches:
        for tile in (tile for batch in batches for tile in batch.to_struct_array()):
            if len(tile_edges := _find_edges_within_tile(tile, max_distance)):
                yield tile_edges

    chunk = pmod(F.hash("fingerprint"), "chunks")
    members = postings.withColumns({"chunk": chunk, "in_core": lit(False)})
    first, end = 0, 1
    while first < max_chunks:
        members = materialize(members.filter(col("chunks") > first))
        tiles = _tiles(members, first, end, chunk_size)
        edges = map_batches(
            tiles, find_edges, "key LONG, a LONG, b LONG, joins_core BOOLEAN"
        )
        edges = materialize(edges.distinct())
        yield edges.filter("a != b").select("a", "b")
        new_core = edges.filter("joins_core").selectExpr(
            "key", "a AS fingerprint", "joins_core"
        )
        members = members.join(new_core.distinct(), ["key", "fingerprint"], "left")
        members = members.withColumn("in_core", nvl("joins_core", "in_core")).drop(
            "joins_core"
        )
        first, end = end, end * _PASS_GROWTH


def _tiles(members: DataFrame, first: int, end: int, chunk_size: int) -> DataFrame:
    """Pair each band of a list's probes with each of its chunks in ``[first, end)``.

    Each row holds the probes in ``seekers`` and the chunk's members in ``core`` and ``others``.
    """
    num_bands = ceil(count("*") / chunk_size).cast("int").alias("bands")
    band_counts = members.filter("NOT in_core").groupBy("key").agg(num_bands)
    members = join_lookup(members, band_counts, "key", spread_by=["fingerprint"])
    probes = members.filter("NOT in_core").select(
        "key",
        explode(sequence(lit(first), least("chunks", lit(end)) - 1)).alias("chunk"),
        pmod(xxhash64("fingerprint"), "bands").alias("band"),
        col("fingerprint").alias("seekers"),
    )
    targets = members.filter(col("chunk").between(first, end - 1)).select(
        "key",
        "chunk",
        explode(index_range(col("bands"))).alias("band"),
        expr("IF(in_core, fingerprint, NULL) AS core"),
        expr("IF(in_core, NULL, fingerprint) AS others"),
    )
    tiles = probes.unionByName(targets, allowMissingColumns=True).groupBy(
        "key", "chunk", "band"
    )
    return tiles.agg(
        *(collect_list(role).alias(role) for role in ("core", "others", "seekers"))
    )


def _find_near_indices(xors: np.ndarray, max_distance: int) -> np.ndarray:
    """Return indices of the XORed pairs that pass the byte-match and Hamming distance checks."""
    xors = xors.view(np.uint64)
    shared_bytes = np.bitwise_count((xors.view(np.uint8) == 0).view(np.uint64))
    candidates = np.flatnonzero(shared_bytes >= _BYTES - max_distance)
    return candidates[np.bitwise_count(xors[candidates]) <= max_distance]


def _find_near_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, ...]:
    return np.divmod(
        _find_near_indices(np.bitwise_xor.outer(left, right).ravel(), max_distance),
        len(right),
    )


def _find_edges_within_lists(
    posting_lists: pa.ListArray, max_distance: int
) -> pa.RecordBatch:
    """Find edges by comparing members 1, 2, ... positions apart, vectorized across all lists."""
    members = posting_lists.flatten().to_numpy()
    lengths = posting_lists.value_lengths().to_numpy()
    list_ends = np.repeat(lengths_to_offsets(lengths)[1:], lengths)
    distinct, nodes = np.unique(members, return_inverse=True)
    parents = np.arange(len(distinct))
    indices = np.arange(len(members))
    for gap in range(1, lengths.max(initial=0)):
        indices = indices[indices + gap < list_ends[indices]]
        matches = indices[
            _find_near_indices(members[indices] ^ members[indices + gap], max_distance)
        ]
        _union_components(parents, nodes[matches], nodes[matches + gap])
    children = np.flatnonzero(parents != np.arange(len(parents)))
    return pa.record_batch(
        {"a": distinct[children], "b": distinct[_find_roots(parents, children)]}
    )


def _find_edges_within_tile(tile: pa.StructScalar, max_distance: int) -> pa.RecordBatch:
    """Find edges between a band of probes and a chunk, treating the whole core as node 0."""
    core, others, probes = (
        np.sort(tile[role].values) for role in ("core", "others", "seekers")
    )
    if tile["chunk"].as_py() == 0 and len(others):
        # All first-pass tiles hold the same chunk, so they pick the same highest-degree anchor.
        core = others[
            np.bincount(_find_near_pairs(others, others, max_distance)[0]).argmax(),
            None,
        ]
    targets = np.concatenate([core, others])
    members = np.concatenate([targets, probes])
    nodes = np.arange(len(members))
    parents = np.where(nodes < len(core), 0, nodes)
    probe_indices, target_indices = _find_near_pairs(probes, targets, max_distance)
    _union_components(parents, probe_indices + len(targets), target_indices)
    children = nodes[(parents != nodes) & (nodes >= len(core))]
    roots = _find_roots(parents, children)
    edges = {
        "key": pa.repeat(tile["key"], len(children)),
        "a": members[children],
        "b": members[roots],
        "joins_core": roots < len(core),
    }
    return pa.record_batch(edges)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[nodes] = roots = ancestors
    return roots


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        parents[np.maximum(left, right)] = np.minimum(left, right)
