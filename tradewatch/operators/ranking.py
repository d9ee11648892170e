"""Rank anomalies globally and per day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.functions.clock import utc_date
from tradewatch.functions.literals import identifier
from tradewatch.operators.numbering import with_global_row_number
from tradewatch.operators.scoring import filter_anomalies
from tradewatch.workspace import cached, materialize


def rank_anomalies(scored: DataFrame, id_column: str | None = None) -> DataFrame:
    """Return all anomalies sorted by descending score, with a 1-based `anomaly_rank`.

    Ties are broken by `id_column`, or arbitrarily without one, so that rows with equal scores can
    still be distributed across partitions.
    """
    anomalies = filter_anomalies(scored)
    if id_column is None:
        anomalies = materialize(
            anomalies.selectExpr("*", "monotonically_increasing_id() AS _tie")
        )
    else:
        anomalies = anomalies.selectExpr("*", f"{identifier(id_column)} AS _tie")
    with cached(anomalies):
        return with_global_row_number(
            anomalies, "anomaly_rank", F.desc("anomaly_score"), "_tie"
        ).drop("_tie")


def top_per_day(
    scored: DataFrame, top_n: int = 10, id_column: str = "line_id"
) -> DataFrame:
    """Return the `top_n` anomalies by score per symbol and `trade_date`, with their `day_rank`.

    Spark limits each task's output to `top_n` rows per group before the shuffle.
    """
    anomalies = filter_anomalies(scored).selectExpr(
        "*", f"{utc_date('ts')} AS trade_date"
    )
    order_by = f"anomaly_score DESC, {identifier(id_column)}"
    return anomalies.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY symbol, trade_date ORDER BY {order_by}) AS day_rank",
    ).filter(f"day_rank <= {top_n}")
