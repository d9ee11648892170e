"""Size checks for results that are broadcast or collected to the driver."""

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from tradewatch.workspace import materialize

MAX_FETCHED_ROWS = 500_000
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def fetch(df: DataFrame, description: str, limit: int = MAX_FETCHED_ROWS) -> list[Row]:
    """Collect a small result to the driver. Raise rather than truncate if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"Expected at most {limit:,} {description}, but there are more."
        )
    return rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join, and broadcast it if it is within the size limits.

    The input is computed once, and nothing is collected until its size is known. A larger input
    enters a shuffle join as a plain scan, which adaptive query execution (AQE) requires to split
    skewed partitions on the other side.
    """
    observation = Observation()
    metrics = (
        "count(*) AS rows",
        "coalesce(sum(octet_length(string(struct(*)))), 0) AS bytes",
    )
    materialized_df = materialize(df.observe(observation, *map(F.expr, metrics)))
    if (
        observation.get["rows"] > MAX_BROADCAST_ROWS
        or observation.get["bytes"] > MAX_BROADCAST_BYTES
    ):
        return materialized_df
    if not observation.get["rows"]:
        return materialized_df.limit(0)
    return F.broadcast(
        df.sparkSession.createDataFrame(
            materialized_df.toArrow(), materialized_df.schema
        )
    )
