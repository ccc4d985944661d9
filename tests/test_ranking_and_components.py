import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from logwright.operators import hot_groups
from logwright.operators.components import connected_components
from logwright.operators.hot_groups import with_group_minimum, with_group_size
from logwright.operators.ranking import number_rows
from tests.samples import rows


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small shuffles use all partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    rng = random.Random(2)
    pairs = [
        (rng.choice("aaaaabcd"), value) for value in rng.sample(range(10**6), 2_000)
    ]
    return sorted(pairs), spark.createDataFrame(pairs, "key STRING, value INT")


def test_rows_are_numbered_across_partitions(skewed, many_partitions):
    pairs, df = skewed
    counts = Counter()
    expected_group_ranks = [
        (key, value, counts.update(key) or counts[key]) for key, value in pairs
    ]
    assert rows(number_rows(df, ["value"], ["key"])) == expected_group_ranks
    values_desc = sorted((value for _, value in pairs), reverse=True)
    global_ranks_df = number_rows(df, [desc("value")])
    assert rows(global_ranks_df, "rank_no", "value") == list(enumerate(values_desc, 1))
    assert number_rows(df.filter("false"), ["value"], ["key"]).isEmpty()


@pytest.fixture(params=[10**6, 100], ids=["whole groups", "salted groups"])
def any_task_size(request, monkeypatch):
    monkeypatch.setattr(hot_groups, "ROWS_PER_TASK", request.param)


def test_adds_group_minimum_and_size_to_every_row(
    skewed, many_partitions, any_task_size
):
    pairs, df = skewed
    min_by_key = dict(reversed(pairs))
    size_by_key = Counter(key for key, _ in pairs)
    with_min_df = with_group_minimum(df, ["key"], "value", "least", len(pairs))
    assert rows(with_group_size(with_min_df, ["key"], "size", len(pairs))) == [
        (key, value, min_by_key[key], size_by_key[key]) for key, value in pairs
    ]


def _reference_components(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted(pair for pair in labels.items() if pair[0] != pair[1])


def test_connected_components_on_path_star_and_random_graphs(spark, any_task_size):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *((node, node + 1) for node in range(300)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2999, node) for node in range(2000, 2500)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(300)),
        *[(5000, 5000), (5001, 5002), (5002, 5001)],
    ]
    edges_df = spark.createDataFrame(edges, "a INT, b INT")
    assert rows(connected_components(edges_df)) == _reference_components(edges)
    assert connected_components(edges_df.filter("a = b")).isEmpty()
