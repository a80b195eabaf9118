"""Discover queries and CLI commands by introspection."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from lakewright import plans

Query = Callable[[SparkSession, str], DataFrame]


def get_public_functions(
    module: ModuleType, first_parameter: str
) -> dict[str, Callable]:
    """Return the public functions defined in ``module`` that take ``first_parameter`` first, in definition order."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == first_parameter
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return a module's queries: the public functions whose first parameter is ``spark``."""
    return get_public_functions(module, "spark")


def get_queries_by_domain() -> dict[str, dict[str, Query]]:
    """Return the queries in ``lakewright.plans``, grouped by domain."""
    domains = (module.name for module in iter_modules(plans.__path__))
    return {
        domain: get_module_queries(import_module(f"{plans.__name__}.{domain}.queries"))
        for domain in domains
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all domains, keyed by name."""
    return {
        name: query
        for queries in get_queries_by_domain().values()
        for name, query in queries.items()
    }
