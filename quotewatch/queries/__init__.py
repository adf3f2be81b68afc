"""Ready-made runs of the jobs and operators, each a function of a session and a folder of feeds.

Those that save tables do so in a new scratch warehouse inside the cluster's shared folder, and enter
them in the session catalog where no lasting table has the name. Scheduled work calls the jobs in ``plans``
and ``streaming`` with a lasting warehouse instead.

Beside each module, ``<module>_sql.py`` states the same results in DuckDB's SQL
wherever SQL can, and the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotewatch.queries import (
    anomalies,
    deliveries,
    detectors,
    downloads,
    features,
    feeds,
    jobs,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's query modules, by name."""
    return {
        name: member
        for module in (
            feeds,
            downloads,
            features,
            detectors,
            anomalies,
            deliveries,
            jobs,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
