"""Registry of built-in queries. Each takes a session and a directory of Parquet input tables."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import queries as analytics
from starmart.baskets import queries as baskets
from starmart.geography import queries as geography
from starmart.models import queries as models
from starmart.quality import queries as quality
from starmart.reports import queries as reports
from starmart.sentiment import queries as sentiment
from starmart.sketches import queries as sketches
from starmart.star import queries as star


def discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(
    star, sentiment, reports, quality, analytics, geography, baskets, sketches, models
)
