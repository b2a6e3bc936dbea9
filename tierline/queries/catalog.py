"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierline.queries import (
    attribution,
    billing,
    bonus,
    finance,
    legacy,
    models,
    network,
    payouts,
    posting,
    programme,
    reports,
    state,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    upkeep,
    bonus,
    state,
    reports,
    attribution,
    payouts,
    posting,
    legacy,
    streams,
)
_ANALYTICS_MODULES = (programme, finance, billing, network, models)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions with the signature `(spark, extract)`, keyed by name."""
    return {
        name: function
        for module in (*_JOB_MODULES, *_ANALYTICS_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "extract"]
    }
