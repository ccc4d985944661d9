"""Detect distributed scans by grouping IP addresses that request the same nonexistent paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from logwright.functions.measures import is_error
from logwright.operators.components import connected_components
from logwright.operators.hot_groups import (
    salted_join,
    with_group_minimum,
    with_group_size,
)
from logwright.workspace import materialize

NOT_FOUND = 404


def find_probes(requests: DataFrame) -> DataFrame:
    """Return the distinct (endpoint, IP) pairs for 404s on endpoints that never succeeded."""
    is_not_found = col("status_code") == NOT_FOUND
    # Find 404s and successes in a single scan: a null IP marks an endpoint that has succeeded.
    pairs = requests.filter(is_not_found | ~is_error()).select(
        "endpoint", when(is_not_found, col("ip")).alias("ip")
    )
    pairs = materialize(pairs.distinct())
    not_found = pairs.filter("ip IS NOT NULL")
    valid_endpoints = pairs.filter("ip IS NULL").drop("ip")
    return salted_join(
        not_found, valid_endpoints, ["endpoint"], "left_anti", pairs.count()
    )


def scanner_groups(requests: DataFrame) -> DataFrame:
    """Group probing clients into connected components linked by shared probed endpoints.

    To avoid pairwise edges between clients, each endpoint is represented by its ``hub``, the
    minimum IP that probed it. Each client links its hubs only to their minimum, its ``anchor``. The
    graph therefore has at most one node per endpoint, regardless of the number of clients.
    """
    probes = materialize(find_probes(requests))
    row_count = probes.count()
    hubs = materialize(
        with_group_minimum(probes, ["endpoint"], "ip", "hub", row_count).drop(
            "endpoint"
        )
    )
    edges = with_group_minimum(hubs, ["ip"], "hub", "anchor", row_count)
    components = connected_components(edges.select("hub", "anchor")).toDF(
        "anchor", "root"
    )
    clients = hubs.groupBy("ip").agg(
        F.min("hub").alias("anchor"), count("*").alias("probed_endpoints")
    )
    members = salted_join(
        clients, components, ["anchor"], "left", row_count
    ).selectExpr("ip", "coalesce(root, anchor) AS group_ip", "probed_endpoints")
    with_size = with_group_size(members, ["group_ip"], "group_size", row_count)
    return with_size.select("ip", "group_ip", "group_size", "probed_endpoints")
