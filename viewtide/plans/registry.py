"""Registry for looking up a query or its reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

from viewtide.plans import (
    analysis,
    checks,
    estimates,
    ingest,
    loads,
    models,
    reports,
    streams,
)

_MODULES = (ingest, checks, loads, streams, reports, analysis, estimates, models)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL for its default parameters, or None if it has none.

    The SQL is defined under the upper-case query name in the sibling ``_sql`` module. That module
    is imported lazily because running a query never needs it.
    """
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )
