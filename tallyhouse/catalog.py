"""Finding the ready-made queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.billing import queries as billing
from tallyhouse.ledger import queries as ledger
from tallyhouse.payroll import queries as payroll
from tallyhouse.practice import queries as practice
from tallyhouse.streaming import queries as streaming


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the ``queries`` modules, which take a session and a data folder."""
    return {
        name: function
        for module in (ledger, practice, payroll, billing, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
