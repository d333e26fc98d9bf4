"""Discovery of the predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casetide import plans


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public functions that take ``(spark, tables_dir)``, keyed by name."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "tables_dir" in inspect.signature(function).parameters
    }


def get_date_parameters(query: Callable[..., DataFrame]) -> dict[str, date]:
    """Return a query's date parameters and their defaults, in signature order."""
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default for param in parameters if param.annotation is date
    }
