"""Predefined queries over a folder of input tables.

Every query is a function of ``(spark, folder)`` that returns a DataFrame. Date-dependent queries
also take a ``run_date``. Queries that run a job or a stream write to a new folder in the shared
working storage and return the written data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from demandlens.queries import (
    diagnostics,
    extracts,
    history,
    lists,
    portfolios,
    reports,
    usage,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = (
        extracts,
        portfolios,
        lists,
        reports,
        history,
        diagnostics,
        usage,
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if getattr(member, "__module__", None) == module.__name__
        and not name.startswith("_")
    }
