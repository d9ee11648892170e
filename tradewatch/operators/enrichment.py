"""Enrichment of scored trades with product reference data and market notices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.bounded import broadcast_if_small
from tradewatch.functions.clock import HOUR, period_start
from tradewatch.functions.literals import identifier
from tradewatch.operators.columns import aggregate, alias_columns
from tradewatch.operators.segments import with_segment


def with_products(trades: DataFrame, products: DataFrame) -> DataFrame:
    """Left join trades to products on `symbol`, adding `is_listed` and the product columns."""
    product_lookup = broadcast_if_small(products.selectExpr("*", "true AS is_listed"))
    product_columns = [name for name in products.columns if name != "symbol"]
    return trades.join(product_lookup, "symbol", "left").selectExpr(
        *map(identifier, trades.columns),
        "is_listed IS TRUE AS is_listed",
        *map(identifier, product_columns),
    )


def count_trades_during_notices(scored: DataFrame, notices: DataFrame) -> DataFrame:
    """Count trades and anomalies during each notice, for its symbol or for all symbols if null.

    Time is segmented at every hour and at each notice's start and end. Trades are pre-aggregated
    per segment before the range join, so overlapping notices never fan out individual trades.
    """
    boundaries = notices.selectExpr(
        "explode(array(starts_at, ends_at)) AS cut"
    ).selectExpr("cut", f"{period_start('cut', HOUR)} AS hour_start")
    trades_with_hour = scored.selectExpr(
        "*", f"{period_start('ts', HOUR)} AS hour_start"
    )
    segment_totals = (
        with_segment(trades_with_hour, boundaries, "hour_start", "ts")
        .selectExpr(
            "*", "coalesce(segment_start, hour_start) AS piece_start", "symbol AS scope"
        )
        .groupingSets(
            [["piece_start", "scope"], ["piece_start"]], "piece_start", "scope"
        )
        .agg(
            *alias_columns(
                size="count(*)",
                flagged="sum(anomaly_prediction)",
                top="max(anomaly_score)",
            )
        )
    )
    join_condition = F.expr(
        "symbol <=> scope AND starts_at <= piece_start"
        " AND (piece_start < ends_at OR ends_at IS NULL)"
    )
    return aggregate(
        notices.join(segment_totals, join_condition, "left"),
        ["notice_id", "notice_kind"],
        trades="coalesce(sum(size), 0)",
        anomalies="coalesce(sum(flagged), 0)",
        anomaly_rate="sum(flagged) / sum(size)",
        max_score="max(top)",
    )
