"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from poolstay.plans import (
    dollars,
    incentives,
    loads,
    logs,
    market,
    marts,
    models,
    positions,
    quality,
    staging,
    streams,
    survival,
    wallets,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    logs,
    loads,
    staging,
    positions,
    marts,
    survival,
    incentives,
    market,
    dollars,
    wallets,
    models,
    quality,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
