"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from funnelmill.plans import audits, ingestion, live, modelling, reporting, steps

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (ingestion, reporting, audits, live, modelling, steps)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
