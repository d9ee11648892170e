"""Named queries. Each takes a SparkSession and the input data directory and returns a DataFrame.

Queries connect tables to operators and jobs. All writes go to a new path in the shared directory,
so queries never modify their input or interfere with each other.
"""

import inspect

from tradewatch.plans import (
    analytics,
    feed,
    quality,
    scoring,
    topic,
    training,
    warehouse,
)
from tradewatch.plans.results import Query


def named_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in (feed, topic, quality, training, scoring, warehouse, analytics)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
