"""Registry of built-in queries, keyed by name."""

from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from chargeloom.queries import files, learned, payers, prices, upkeep

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if getattr(query, "__module__", None) == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(files, payers, prices, upkeep, learned)
