import math
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, lit, repeat

from logwright.llm import queries, skew
from logwright.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document,
    documents,
    sort_rows,
    split_words,
)


def make_corpus(spark, source_sizes: dict):
    return documents(
        spark,
        [
            make_document(0, "w " * size, source=name)
            for name, size in source_sizes.items()
        ],
    )


def collect_source_targets(docs, config) -> dict:
    return {
        row.source: row.target for row in compute_source_targets(docs, config).collect()
    }


def test_weights_are_assigned_round_robin_in_code_point_order_with_nulls_last(spark):
    docs = make_corpus(spark, {None: 300, "b": 300, "Z": 300, "🙂": 300, "\uffee": 300})
    expected = {"Z": 500, "b": 200, "\uffee": 100, "🙂": 500, None: 200}
    assert collect_source_targets(docs, queries.TRAINING_MIX) == pytest.approx(expected)


def test_excess_budget_is_redistributed_until_no_source_exceeds_max_repeats(spark):
    # Source b exceeds the 3-repeat cap only after receiving its share of the excess from a and d.
    docs = make_corpus(spark, {"a": 10, "b": 60, "c": 500, "d": 0, "e": 430})
    expected = {"a": 30, "b": 180, "c": 790 / 3, "d": 0, "e": 1580 / 3}
    assert collect_source_targets(docs, queries.TRAINING_MIX) == pytest.approx(expected)


def test_named_weights_with_budget_exceeding_available_data(spark):
    docs = make_corpus(spark, {"a": 10, None: 20, "unlisted": 70})
    config = MixConfig({"a": 1, None: 3}, budget=2, max_repeats=2)
    assert collect_source_targets(docs, config) == {"a": 20, None: 40, "unlisted": 0}


def test_sampled_sizes_approximate_targets_regardless_of_partitioning(spark):
    source = expr("IF(id % 3 = 0, 'hot', CAST(id % 7 AS STRING))").alias("source")
    text = repeat(lit("w "), (col("id") % 11).cast("int")).alias("text")
    docs = spark.range(60_000).select(col("id").alias("doc_id"), text, source)
    single_seed_config = replace(queries.TRAINING_MIX, seeds=[0])
    plan = plan_mix(docs, single_seed_config)
    for row in (
        plan.groupBy("source", "target").agg(expr("sum(size * copies) AS n")).collect()
    ):
        assert row.n == pytest.approx(row.target, rel=0.05)
    assert plan.exceptAll(plan_mix(docs.repartition(5), single_seed_config)).isEmpty()


def test_query_rounds_sampling_rate_to_whole_copies_without_python_udfs(
    spark, sample_dir, sample
):
    result = queries.source_mix(spark, sample_dir)
    rows = result.orderBy("doc_id").collect()
    assert [row.size for row in rows] == [len(split_words(row.text)) for row in sample]
    for row in rows:
        rate = row.target / row.source_size
        assert (
            row.taken in (math.floor(rate) * row.size, math.ceil(rate) * row.size)
            and rate <= 3
        )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_small_sources_approximate_targets_and_plan_is_deterministic(spark, sample_dir):
    docs = queries.read_documents(spark, sample_dir)
    plan = plan_mix(docs, queries.TRAINING_MIX)
    for row in (
        plan.groupBy("source", "target").agg(expr("sum(size * copies) AS n")).collect()
    ):
        assert row.n == pytest.approx(row.target, rel=0.1)
    assert sort_rows(plan) == sort_rows(
        plan_mix(docs.repartition(3), queries.TRAINING_MIX)
    )


def test_handles_edge_cases_with_broadcast_and_salted_joins(
    odd_docs, no_docs, monkeypatch
):
    plan = plan_mix(odd_docs, queries.TRAINING_MIX).collect()
    expected_sizes = (
        (row.doc_id, len(split_words(row.text))) for row in EDGE_CASE_ROWS
    )
    assert sort_rows((row.doc_id, row.size) for row in plan) == sort_rows(
        expected_sizes
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    mixed = mix_sources(odd_docs, queries.TRAINING_MIX).collect()
    assert set(mixed) <= set(odd_docs.collect())
    expected_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed) == expected_counts
    assert mix_sources(no_docs, queries.TRAINING_MIX).isEmpty()
