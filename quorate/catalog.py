"""Registry of runnable queries: the public functions of the ``queries`` modules, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quorate.models import queries as model_queries
from quorate.plans import queries as plan_queries
from quorate.reports import queries as report_queries
from quorate.sources import queries as source_queries
from quorate.streaming import queries as stream_queries

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: func
    for module in (
        source_queries,
        plan_queries,
        report_queries,
        stream_queries,
        model_queries,
    )
    for name, func in vars(module).items()
    if inspect.isfunction(func)
    and func.__module__ == module.__name__
    and not name.startswith("_")
}
