"""Config-driven measures, each defined by a name, aggregate function and column."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from logwright.functions.measures import (
    to_hundredths,
    is_error,
    rounded_mean,
    rounded_percent,
)
from logwright.operators.parsing import REQUEST_COLUMNS
from logwright.operators.percentiles import percentile, build_histogram, with_ranks

DEFAULT_KEYS = ("log_date", "window_start", "endpoint")

# Log pattern field names that a configuration can use as aliases for request columns.
FIELD_COLUMNS = {
    "status": "status_code",
    "bytes": "bytes_sent",
    "response_time": "response_time_ms",
}

_NUMERIC = tuple(FIELD_COLUMNS.values())
_ALLOWED_COLUMNS_BY_FUNCTION = {
    "count": REQUEST_COLUMNS,
    "min": REQUEST_COLUMNS,
    "max": REQUEST_COLUMNS,
    "sum": _NUMERIC,
    "mean": _NUMERIC,
    "error_rate": ("status_code",),
}
_PERCENTILE = re.compile(r"percentile_(100|[1-9]?[0-9])")


@dataclass(frozen=True)
class Measure:
    """A named aggregate of a request column.

    ``func`` is count, min, max, sum, mean, error_rate or percentile_<0 to 100>.
    """

    name: str
    func: str
    column: str

    def __post_init__(self) -> None:
        allowed = (
            _NUMERIC
            if self.percent is not None
            else _ALLOWED_COLUMNS_BY_FUNCTION.get(self.func)
        )
        if allowed is None:
            raise ValueError(
                f"measure {self.name!r} has the unknown function {self.func!r}"
            )
        if self.source not in REQUEST_COLUMNS:
            raise ValueError(
                f"measure {self.name!r} has the unknown column {self.column!r}"
            )
        if self.source not in allowed:
            raise ValueError(
                f"measure {self.name!r} cannot take {self.func} of {self.column!r}"
            )

    @property
    def source(self) -> str:
        """The request column to aggregate, with aliases resolved."""
        return FIELD_COLUMNS.get(self.column, self.column)

    @property
    def percent(self) -> int | None:
        """The requested percentile (0 to 100), or None for other functions."""
        match = _PERCENTILE.fullmatch(self.func)
        return int(match[1]) if match else None


STANDARD_MEASURES = (
    Measure("request_count", "count", "endpoint"),
    Measure("error_rate", "error_rate", "status"),
    Measure("avg_response_ms", "mean", "response_time"),
    Measure("p95_response_ms", "percentile_95", "response_time"),
)


def configured_metrics(
    requests: DataFrame,
    measures: Sequence[Measure],
    keys: Sequence[str] = DEFAULT_KEYS,
    **custom: Column,
) -> DataFrame:
    """Aggregate requests by ``keys``, with one column per measure or ``custom`` Spark aggregate.

    All measures share one pass over the requests, except that each additional percentile source
    column needs its own. The ``custom`` aggregates share one more pass.
    """
    names = [*keys, *(measure.name for measure in measures), *custom]
    if len(names) == len(keys) or len(set(names)) < len(names):
        raise ValueError(
            f"expected at least one measure, and no name twice, in {names}"
        )
    percentile_columns = list(
        dict.fromkeys(m.source for m in measures if m.percent is not None)
    ) or [None]
    results = []
    for source in percentile_columns:
        pass_measures = [
            m
            for m in measures
            if source == (percentile_columns[0] if m.percent is None else m.source)
        ]
        if pass_measures:
            results.append(
                _aggregate_single_pass(requests, keys, pass_measures, source)
            )
    if custom:
        results.append(
            requests.groupBy(*keys).agg(*(c.alias(n) for n, c in custom.items()))
        )
    joined = reduce(lambda left, right: left.join(right, list(keys)), results)
    return joined.select(*(f"`{name}`" for name in names))


def _aggregate_single_pass(
    requests: DataFrame,
    keys: Sequence[str],
    measures: list[Measure],
    percentile_column: str | None,
) -> DataFrame:
    """Compute percentiles from a histogram, and other measures from per-bin partial aggregates."""
    partial_aggs, final_aggs = [], []
    for index, measure in enumerate(measures):
        if measure.percent is None:
            partial_agg, final_agg = _partial_and_final_aggregates(
                measure, col(f"_subtotal_{index}")
            )
            partial_aggs.append(partial_agg.alias(f"_subtotal_{index}"))
        else:
            final_agg = percentile(measure.percent, "_value")
        final_aggs.append(final_agg.alias(measure.name))
    with_value = requests.withColumn(
        "_value", col(percentile_column) if percentile_column else lit(0)
    )
    histogram = build_histogram(with_value, keys, *partial_aggs, value="_value")
    return with_ranks(histogram, keys, "_value").groupBy(*keys).agg(*final_aggs)


def _partial_and_final_aggregates(
    measure: Measure, subtotal: Column
) -> tuple[Column, Column]:
    """Return a measure's partial aggregate over requests and final aggregate over ``subtotal``."""
    request_count = F.sum("request_count")
    match measure.func:
        case "count":
            return count(measure.source), F.sum(subtotal)
        case "min":
            return F.min(measure.source), F.min(subtotal)
        case "max":
            return F.max(measure.source), F.max(subtotal)
        case "sum" if measure.source == "response_time_ms":
            return F.sum(to_hundredths(measure.source)), F.sum(subtotal) / 100
        case "sum":
            return F.sum(measure.source), F.sum(subtotal)
        case "mean":
            sample_count = F.sum(when(subtotal.isNotNull(), col("request_count")))
            return F.sum(to_hundredths(measure.source)), rounded_mean(
                F.sum(subtotal), sample_count
            )
        case _:
            return count_if(is_error()), rounded_percent(F.sum(subtotal), request_count)
