"""Approximate nearest neighbour search by inner product, using one graph index per shard.

Vectors are hash-partitioned into shards of bounded size. Each query block searches every shard, and
the top matches per shard are merged. Both input tables have ``vec_id`` and ``embedding`` columns.

A row is ignored if its id is null, or its vector is null, zero or has a null or non-finite
component. Rows are deduplicated by id and vector. Only vectors of the same dimension are compared.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from logwright.llm.corpus import index_range
from logwright.llm.pruned_graph import (
    NO_NODE,
    GraphSettings,
    beam_search,
    build_graph,
    to_scaled_float32,
)
from logwright.llm.tasks import lengths_to_offsets, concat_ranges, ship_package
from logwright.operators.ranking import top_per_group
from logwright.workspace import materialize

_NODE_SCHEMA = (
    "width INT, shard INT, node INT, vector ARRAY<DOUBLE>, vec_ids ARRAY<LONG>, "
    "edges ARRAY<INT>, is_entry BOOLEAN"
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 128

# Maps a batch of query vectors to one row of candidate nodes each, padded with ``NO_NODE``.
CandidateFinder = Callable[[np.ndarray], np.ndarray]


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8192,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Build a graph per shard and return one row per node. The index can be stored for later use.

    Identical vectors in a shard are merged into one node holding all their ids, so duplicates do
    not degrade the graph.
    """

    def index_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        unique_vectors, row_nodes = np.unique(
            _to_matrix(shard["vector"]), axis=0, return_inverse=True
        )
        ids = shard["vec_id"].to_numpy()
        edges, entry_points = build_graph(unique_vectors, settings)
        nodes = np.arange(len(unique_vectors), dtype=np.int32)
        columns = {
            "width": pa.repeat(key[0], len(nodes)),
            "shard": pa.repeat(key[1], len(nodes)),
            "node": nodes,
            "vector": _to_list_array(
                unique_vectors, np.full(len(nodes), unique_vectors.shape[1])
            ),
            "vec_ids": _to_list_array(
                ids[np.lexsort([ids, row_nodes])], np.bincount(row_nodes)
            ),
            "edges": _to_list_array(edges, np.full(len(nodes), edges.shape[1])),
            "is_entry": np.isin(nodes, entry_points),
        }
        return pa.table(columns)

    ship_package(vectors.sparkSession)
    sharded = _assign_hash_partitions(
        _filter_valid_vectors(vectors), "shard", shard_rows
    )
    return materialize(
        sharded.groupBy("width", "shard").applyInArrow(index_shard, _NODE_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int = 8192,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact inner
    product in double precision, and ties go to the smaller id. A query never matches its own id.
    Queries that share an id get a single result list containing the best of their matches.
    """
    finder_factory = partial(_make_beam_finder, width=max(settings.search_width, k + 1))
    return _search_shards(index, queries, k, block_rows, finder_factory)


def search_exhaustively(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return the ground truth for ``search_index`` by scoring every node against every query."""
    return _search_shards(
        index, queries, k, block_rows, partial(_make_exact_finder, k=k)
    )


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    settings: GraphSettings = GraphSettings(),
) -> float:
    """Return the recall@k of ``search_index``, or 1 if there are no true neighbours.

    Use this to tune ``search_width`` for a new type of embedding.
    """
    approx_matches = search_index(index, queries, k, settings=settings).withColumn(
        "is_found", lit(1)
    )
    join_keys = ["query_id", "vec_id"]
    ground_truth = search_exhaustively(index, queries, k).select(join_keys).distinct()
    joined = ground_truth.join(
        approx_matches.select(*join_keys, "is_found").distinct(), join_keys, "left"
    )
    return joined.selectExpr("nvl(avg(nvl(is_found, 0)), 1D)").first()[0]


def _search_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int,
    finder_factory: Callable[[pa.Table], CandidateFinder],
) -> DataFrame:
    def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        batches = (
            _search_query_block(nodes, block, k, finder_factory(nodes))
            if nodes.num_rows
            else []
        )
        return pa.Table.from_batches(batches, _MATCH_SCHEMA)

    ship_package(index.sparkSession)
    blocks = _assign_hash_partitions(
        _filter_valid_vectors(queries), "block", block_rows
    )
    nodes = index.withColumn("block", explode(_all_partition_ids(blocks, "block")))
    blocks = blocks.withColumn("shard", explode(_all_partition_ids(index, "shard")))
    group_keys = ["width", "shard", "block"]
    cogrouped = nodes.groupBy(*group_keys).cogroup(blocks.groupBy(*group_keys))
    matches = cogrouped.applyInArrow(
        search_shard, "query_id LONG, vec_id LONG, score DOUBLE"
    )
    top_k = top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    is_nonzero = exists("vector", lambda component: component != 0)
    valid_vectors = df.filter(
        col("vec_id").isNotNull() & is_finite & is_nonzero
    ).distinct()
    return materialize(valid_vectors.withColumn("width", size("vector")))


def _lookup_count_by_width(counts: DataFrame) -> Column:
    """Look up each row's count by vector dimension, defaulting to 0 for unlisted dimensions."""
    cases = (when(col("width") == width, count) for width, count in counts.collect())
    return coalesce(*cases, lit(0))


def _assign_hash_partitions(
    df: DataFrame, partition_col: str, partition_rows: int
) -> DataFrame:
    num_partitions = _lookup_count_by_width(
        df.groupBy("width").agg(ceil(F.count("*") / partition_rows))
    )
    return df.withColumn(
        partition_col, pmod(xxhash64("vec_id", "vector"), num_partitions).cast("int")
    )


def _all_partition_ids(df: DataFrame, partition_col: str) -> Column:
    return index_range(
        _lookup_count_by_width(df.groupBy("width").agg(F.max(partition_col) + 1))
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values.ravel())


def _make_beam_finder(nodes: pa.Table, width: int) -> CandidateFinder:
    vectors = to_scaled_float32(_to_matrix(nodes["vector"]))
    edges = _to_matrix(nodes["edges"])
    entry_points = np.flatnonzero(nodes["is_entry"])

    def find_candidates(queries: np.ndarray) -> np.ndarray:
        scaled_queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        return beam_search(vectors, edges, entry_points, scaled_queries, width)[0]

    return find_candidates


def _make_exact_finder(nodes: pa.Table, k: int) -> CandidateFinder:
    """Build a brute-force finder that returns ``k + 1`` nodes, since one may be a self-match."""
    by_first_id = np.argsort(pc.list_element(nodes["vec_ids"], 0).to_numpy())
    vectors = _to_matrix(nodes["vector"])[by_first_id]

    def find_candidates(queries: np.ndarray) -> np.ndarray:
        return by_first_id[
            np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, : k + 1]
        ]

    return find_candidates


def _search_query_block(
    nodes: pa.Table, block: pa.Table, k: int, find_candidates: CandidateFinder
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` matches among one shard's candidates for each query in the block."""
    vectors = _to_matrix(nodes["vector"])
    id_lists = nodes["vec_ids"].combine_chunks()
    ids = id_lists.flatten().to_numpy()
    id_offsets = lengths_to_offsets(id_lists.value_lengths())
    for start in range(0, block.num_rows, _QUERY_BATCH_SIZE):
        batch = block.slice(start, _QUERY_BATCH_SIZE)
        queries = _to_matrix(batch["vector"])
        query_ids = batch["vec_id"].to_numpy()
        candidates = find_candidates(queries)
        query_idx = np.nonzero(candidates != NO_NODE)[0]
        matches = candidates[candidates != NO_NODE]
        scores = (queries[query_idx] * vectors[matches]).sum(axis=1)
        # A node's ids are sorted, so only the first k other than the query's own can make the top k.
        counts = np.minimum(np.diff(id_offsets)[matches], k + 1)
        query_idx = np.repeat(query_idx, counts)
        scores = np.repeat(scores, counts)
        matches = ids[concat_ranges(id_offsets[matches], counts)]
        order = np.lexsort([matches, -scores, query_idx])
        order = order[matches[order] != query_ids[query_idx[order]]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        yield pa.record_batch(
            [query_ids[query_idx[top_k]], matches[top_k], scores[top_k]], _MATCH_SCHEMA
        )
