"""Entry points for all analyses and jobs, each with the signature ``(spark, data_dir)``.

``data_dir`` contains the tables defined in ``reelmill.sources.tables``. Jobs write their output to a
new directory under ``spark.checkpoint.dir``; call a job directly to choose its output directory.

Queries that can be expressed in SQL have a matching ``<NAME>_SQL`` constant: a DuckDB reference
implementation written for clarity rather than scale. The tests compare the results of the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmill.queries import actors, catalog, files, models, movies, streams, triplets

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (catalog, actors, models, movies, triplets, files, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or ``None`` if it is not defined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
