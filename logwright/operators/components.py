"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and the number of iterations is logarithmic in the length of a path.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from logwright.operators.hot_groups import with_group_minimum
from logwright.workspace import materialize


def connected_components(
    pairs: DataFrame, with_minimum: Callable[..., DataFrame] = with_group_minimum
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its component.

    The root is the smallest node of a component and has no output row of its own. Pass
    ``with_minimum`` to override how ``with_group_minimum`` handles skew from high-degree nodes.
    """
    ordered = pairs.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(ordered.filter("high != low").distinct())
    while True:
        total_degree, unconverged_count = _convergence_stats(edges)
        if not unconverged_count:
            return edges.toDF("node", "root")
        neighbours = with_minimum(
            _symmetrize_edges(edges), ["node"], "other", "smallest", total_degree
        )
        smaller_neighbours = with_minimum(
            _large_star(neighbours), ["high"], "low", "smallest", total_degree
        )
        edges = materialize(_small_star(smaller_neighbours))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Return the total degree and the number of nodes with degree > 1 and a smaller neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) AS degree"), expr("min(other) AS smallest"))
    )
    return nodes.selectExpr(
        "sum(degree)", "count_if(degree > 1 AND smallest < node)"
    ).first()


def _large_star(neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger = neighbours.filter("other > node")
    return larger.selectExpr("other AS high", "least(node, smallest) AS low").distinct()


def _small_star(smaller_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return smaller_neighbours.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()
