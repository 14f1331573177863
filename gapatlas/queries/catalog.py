"""All queries by name, for the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gapatlas.queries import (
    crosssell,
    dashboard,
    evidence,
    locators,
    marts,
    outlets,
    predictions,
    quality,
    revenue,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of this package, each of which takes a session and an input folder."""
    return {
        name: function
        for module in (
            crosssell,
            dashboard,
            evidence,
            locators,
            marts,
            outlets,
            predictions,
            quality,
            revenue,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and function.__module__ == module.__name__
    }
