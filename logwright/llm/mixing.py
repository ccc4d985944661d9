"""Mix corpus sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target divided by its size. Each document is emitted floor(rate)
times, plus once more if its seeded hash is below the fractional part of the rate. No Python UDFs
are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from logwright.llm.corpus import WORD, doc_id, pack_row, hash_to_uniform, text_or_empty
from logwright.llm.skew import join_lookup
from logwright.operators.ranking import number_rows
from logwright.workspace import materialize


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` maps sources to weights, and unlisted sources are excluded. If it is a sequence, the
    weights are assigned cyclically to the sources in code point order, nulls last. The total target
    is ``budget`` times the corpus word count. No source is repeated more than ``max_repeats``
    times; any shortfall is redistributed among the other sources by weight.

    A few long documents can push a small source far from its target, so each source uses the seed
    in ``seeds`` whose sample is closest to the target. With a single seed, each document is sampled
    independently of the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 3
    seeds: Sequence[int] = range(32)

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or not self.seeds
            or min(*weights, self.budget, self.max_repeats) < 0
        ):
            raise ValueError(
                "a recipe needs weights and seeds, and no amount may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the number of copies of each document in the mix, including those with zero.

    The columns are ``doc_id``, ``source``, ``size`` in words, the source's ``source_size``,
    ``target`` and ``seed``, and ``copies``. A null text has size 0, and a null source is treated
    like any other. A source with no words has target 0 and no copies. Sampling is determined by
    seed, id and text, so reruns are reproducible, null ids are sampled too, and duplicate rows get
    the same copy count. Ties between seeds go to the smallest.
    """
    doc_sizes = _measure_documents(docs)
    return _with_copy_counts(doc_sizes, _select_sampling_seeds(doc_sizes, config))


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by its copy count from ``plan_mix``."""
    df = docs.select(pack_row(), _source_column(), _digest_column())
    with_copies = _with_copy_counts(
        df, _select_sampling_seeds(_measure_documents(docs), config)
    )
    return with_copies.select(inline(array_repeat("row", col("copies"))))


def compute_source_targets(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target``, both in words."""
    return _allocate_targets(docs.select(_source_column(), _size()), config)


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _size() -> Column:
    return regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size")


def _digest_column() -> Column:
    return xxhash64(doc_id(), text_or_empty()).alias("digest")


def _copy_count() -> Column:
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    has_extra_copy = hash_to_uniform(col("seed"), col("digest")) < rate - floor(rate)
    return floor(rate).cast("int") + has_extra_copy.cast("int")


def _measure_documents(docs: DataFrame) -> DataFrame:
    """Materialize the per-document metadata needed for planning, in a single scan of the texts."""
    return materialize(
        docs.select(doc_id(), _source_column(), _size(), _digest_column())
    )


def _with_copy_counts(df: DataFrame, seeded_targets: DataFrame) -> DataFrame:
    joined = join_lookup(df, seeded_targets, "source", spread_by=["digest"])
    return joined.withColumn("copies", _copy_count()).drop("digest")


def _select_sampling_seeds(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    with_targets = join_lookup(
        doc_sizes, _allocate_targets(doc_sizes, config), "source", spread_by=["digest"]
    )
    source_cols = ["source", "source_size", "target"]
    trials = with_targets.withColumn("seed", explode(lit(list(config.seeds))))
    sample_sizes = trials.groupBy(*source_cols, "seed").agg(
        F.sum(col("size") * _copy_count()).alias("taken")
    )
    best_seed = expr("min(struct(abs(taken - target) AS miss, seed)).seed AS seed")
    return sample_sizes.groupBy(source_cols).agg(best_seed)


def _allocate_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _with_weights(source_sizes, config.weights)
    capacity = col("source_size") * config.max_repeats
    allocation = col("weight") * _solve_words_per_weight(
        sources, capacity, config.budget
    )
    return sources.select(
        "source", "source_size", least(allocation, capacity).alias("target")
    )


def _with_weights(source_sizes: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        return materialize(source_sizes).withColumn(
            "weight", coalesce(*cases, lit(0.0))
        )
    weight_array = lit([float(weight) for weight in weights])
    ranked = number_rows(source_sizes, [col("source").asc_nulls_last()])
    return ranked.withColumn(
        "weight", weight_array[(col("rank_no") - 1) % len(weights)]
    )


def _solve_words_per_weight(
    sources: DataFrame, capacity: Column, budget: float
) -> float:
    """Find the words per unit weight by water-filling until no more sources reach capacity."""
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight > capacity
        total_words, capped_words, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (budget * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped
