"""Client behaviour features: request counts by indicator. The IP address is not a feature."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from logwright.functions.clock import utc_hour
from logwright.functions.text import normalize_route

_REQUEST_INDICATORS = {
    "not_found": "status_code = 404",
    "denied": "status_code IN (401, 403)",
    "throttled": "status_code = 429",
    "server_error": "status_code >= 500",
    "redirected": "status_code BETWEEN 300 AND 399",
    "posting": "method = 'POST'",
    "unusual_method": "method NOT IN ('GET', 'POST', 'PUT')",
    "night": "hour < 6",
    "evening": "hour >= 18",
}
_PAGE_ASSET = r"(?i)\.(?:js|css|svg|png|jpe?g|gif|ico|webp|woff2?)\z"

# Each indicator is a request count. ``new_endpoint`` counts a client's first request per endpoint.
INDICATORS = (*_REQUEST_INDICATORS, "by_id", "page_asset", "new_endpoint")


def aggregate_behaviour(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``request_count`` and its count for each of the ``INDICATORS``."""
    with_hour = requests.withColumn("hour", utc_hour("timestamp"))
    endpoint_counts = with_hour.groupBy(*keys, "endpoint").agg(
        expr("count(*) AS requests"),
        *(
            expr(f"count_if({condition}) AS {indicator}")
            for indicator, condition in _REQUEST_INDICATORS.items()
        ),
    )
    endpoint = col("endpoint")
    count = col("requests")
    return endpoint_counts.groupBy(*keys).agg(
        expr("sum(requests) AS request_count"),
        *(
            expr(f"sum({indicator}) AS {indicator}")
            for indicator in _REQUEST_INDICATORS
        ),
        F.sum(when(normalize_route(endpoint) != endpoint, count).otherwise(0)).alias(
            "by_id"
        ),
        F.sum(when(endpoint.rlike(_PAGE_ASSET), count).otherwise(0)).alias(
            "page_asset"
        ),
        expr("count(*) AS new_endpoint"),
    )
