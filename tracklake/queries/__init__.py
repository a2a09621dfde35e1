"""Named queries. Each takes a Spark session and a data directory, runs one job or analysis, and returns its result.

The data directory holds `<table>.parquet` data or a warehouse, and is treated as read-only. Jobs write
to a branch of it under the shared directory configured by `spark.checkpoint.dir`.

For queries expressible in SQL, `sql/<name>.sql` provides a DuckDB equivalent that is independent of the Spark code.
"""

from collections.abc import Callable
from importlib import import_module, resources
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_sql_statements() -> dict[str, str]:
    """Return the SQL statement for each query that has one, keyed by query name."""
    files = resources.files(__name__).joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
