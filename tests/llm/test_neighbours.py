import numpy as np
import pytest

from logwright.llm import queries
from logwright.llm.neighbours import (
    build_index,
    measure_recall,
    search_exhaustively,
    search_index,
)
from logwright.llm.pruned_graph import NO_NODE, GraphSettings, robust_prune
from tests.llm.corpora import sort_rows

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>"


def brute_force(vectors: np.ndarray, k: int = 20) -> dict[tuple[int, int], float]:
    nearest = {}
    for query_id in range(0, len(vectors), 20):
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        neighbour_ids = [
            i for i in np.argsort(-scores, kind="stable")[: k + 1] if i != query_id
        ]
        nearest |= {(query_id, i): scores[i] for i in neighbour_ids[:k]}
    return nearest


def assert_recall(rows: list, expected: dict, least: float) -> None:
    assert len(rows) == len(expected)
    hits = [row for row in rows if (row.query_id, row.vec_id) in expected]
    assert len(hits) >= least * len(expected)
    assert all(
        row.score == pytest.approx(expected[row.query_id, row.vec_id], 1e-12)
        for row in hits
    )
    by_rank = sorted(rows, key=lambda row: (row.query_id, row.rank))
    assert by_rank == sorted(
        rows, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_pruning_keeps_diverse_edges_and_higher_alpha_keeps_more():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [10, 0.0]])
    node = np.array([0])
    candidates = np.array([[4, 3, NO_NODE, 2, 1]])

    def prune(alpha):
        return robust_prune(points, node, candidates, GraphSettings(4, alpha))[
            0
        ].tolist()

    assert prune(1.0) == [1, 3, NO_NODE, NO_NODE]
    assert prune(1.2) == [1, 3, 4, NO_NODE]


@pytest.mark.parametrize("shape", ["even", "clustered", "varied_lengths", "copies"])
def test_recall_across_multiple_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 48))
    if shape == "clustered":
        vectors += 8 * rng.normal(size=(40, 48))[rng.integers(40, size=4000)]
    elif shape == "varied_lengths":
        vectors *= rng.lognormal(sigma=0.7, size=(4000, 1))
    elif shape == "copies":
        vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(df, shard_rows=2000)
    assert index.selectExpr("sum(size(vec_ids))").first()[0] == len(vectors)
    result = search_index(index, df.filter("vec_id % 20 = 0"), k=20, block_rows=90)
    assert_recall(result.collect(), brute_force(vectors), least=0.95)


def test_measured_recall_is_fraction_of_exact_neighbours_retrieved(spark):
    vectors = (
        np.random.default_rng(2).integers(-3, 4, size=(1500, 24)).astype(np.float32)
    )
    vectors[::7] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    low_recall_settings = GraphSettings(degree=3, build_width=4, search_width=1)
    index = build_index(df, 800, low_recall_settings)
    query_df = df.filter("vec_id % 20 = 0")
    expected = brute_force(vectors)
    assert_recall(
        search_exhaustively(index, query_df, 20, block_rows=40).collect(), expected, 1
    )
    rows = search_index(index, query_df, 20, settings=low_recall_settings).collect()
    recall = sum((row.query_id, row.vec_id) in expected for row in rows) / len(expected)
    assert recall < 0.9 and measure_recall(
        index, query_df, 20, low_recall_settings
    ) == pytest.approx(recall)
    assert measure_recall(index, query_df.limit(0), 20) == 1


def test_query_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet").orderBy("vec_id").collect()
    )
    expected = brute_force(np.array([row.embedding for row in rows]))
    assert_recall(
        queries.nearest_neighbours(spark, data_dir).collect(), expected, least=0.97
    )


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (1, [2, -1]),
        (1, [2, -1]),
        (2, [-1, 0]),
        (20, [1, 1, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("-inf")],
    ]
    rows = [*valid_rows, (None, [9, 9]), *((40, vector) for vector in invalid_vectors)]
    float_rows = [
        (vec_id, vector and [x if x is None else float(x) for x in vector])
        for vec_id, vector in rows
    ]
    df = spark.createDataFrame(float_rows, SCHEMA).selectExpr(
        "*", "1 AS vector", "2 AS shard"
    )
    index = build_index(df)
    query_df = df.filter("vec_id % 20 = 0")
    assert sort_rows(search_index(index, query_df, k=20)) == [
        (0, 1, 1, 2),
        (0, 2, 3, 2),
        (0, 3, 2, -1),
    ]
    assert search_index(index, df.limit(0), k=20).isEmpty()
    assert search_index(build_index(df.limit(0)), query_df, k=20).isEmpty()
