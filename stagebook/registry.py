"""Registry of queries by name. A query takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from stagebook.accounting import queries as accounting
from stagebook.models import queries as models
from stagebook.plans import queries as plans
from stagebook.reports import queries as reports
from stagebook.rules import queries as rules
from stagebook.streaming import queries as streaming

Query = Callable[..., DataFrame]


def collect_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = collect_queries(reports, rules, accounting, plans, streaming, models)
