"""Named queries over a directory of the service's tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
output also accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. If a query can be expressed in plain SQL, its package includes an
equivalent ``NAME.sql`` in DuckDB's dialect, which the tests use as a reference implementation.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_query_catalogue() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    queries = {}
    for subpackage in pkgutil.iter_modules(__path__):
        module = import_module(f"{__name__}.{subpackage.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent SQL over views named after the tables, or None if absent."""
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
