"""Bucket a large table by a few boundaries, so range queries avoid a row-level range join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.bounded import broadcast_if_small


def with_segment(
    df: DataFrame, boundaries: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Add `segment_start`: the greatest `cut` at or before `order_col` for the row's `key`.

    It is null before the first boundary. Rows are never duplicated, however many ranges the
    boundaries came from, so range totals can be computed from per-segment aggregates.
    """
    segments = (
        boundaries.selectExpr(f"{key} AS _key", "cut AS segment_start")
        .filter("segment_start IS NOT NULL")
        .distinct()
        .selectExpr(
            "*",
            "lead(segment_start) OVER (PARTITION BY _key ORDER BY segment_start) AS _end",
        )
    )
    join_condition = f"{key} = _key AND {order_col} >= segment_start AND ({order_col} < _end OR _end IS NULL)"
    return df.join(broadcast_if_small(segments), F.expr(join_condition), "left").drop(
        "_key", "_end"
    )
