"""Registry of all named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logwright.plans import (
    archive,
    clients,
    dashboards,
    estimates,
    loads,
    maintenance,
    metrics,
    operations,
    parsing,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_READ_MODULES = (parsing, metrics, clients, dashboards, operations, estimates)
_WRITE_MODULES = (archive, loads, maintenance, streams)

QUERIES: dict[str, Query] = {
    name: member
    for module in _READ_MODULES + _WRITE_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
