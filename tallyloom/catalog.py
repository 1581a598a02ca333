"""Registry of the built-in queries from all packages, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyloom.drills import queries as drills
from tallyloom.estimates import queries as estimates
from tallyloom.models import queries as models
from tallyloom.plans import queries as plans
from tallyloom.quality import queries as quality
from tallyloom.reports import queries as reports
from tallyloom.streaming import queries as streaming


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the `queries` modules by name. Each takes a session and a data directory."""
    return {
        name: function
        for module in (models, plans, streaming, quality, reports, drills, estimates)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
