"""Aggregate the trades preceding each anomaly without a range join.

A lookback window starts `lookback` seconds before its anomaly and ends just before it. Its totals
combine four running sums:

    first second           whole seconds            whole seconds        last second
    [from window start][up to a multiple of lookback][from that multiple][up to the anomaly)

Each window partition sorts at most the distinct timestamps in one second or the seconds in one
lookback. Sums are never subtracted, so a huge trade outside a lookback window cannot cause
precision loss for the small ones inside it.
"""

from pyspark.sql import DataFrame

from tradewatch.functions.clock import MICROS_PER_SECOND, MINUTE, floor_div
from tradewatch.operators.columns import aggregate
from tradewatch.operators.scoring import filter_anomalies
from tradewatch.workspace import materialize

_MEASURES = ("trades", "volume", "turnover")
_TOTALS = {name: f"sum({name})" for name in _MEASURES} | {
    "is_opening": "max(is_opening)",
    "is_closing": "max(is_closing)",
}
_IS_BOUNDARY = "is_opening OR is_closing"


def _build_window_events(scored: DataFrame, lookback: int) -> DataFrame:
    """Emit an event per trade, plus a zero-valued event at the start of each lookback window."""
    opening_flags = "IF(anomaly_prediction = 1, array(false, true), array(false))"
    return (
        scored.selectExpr("*", f"explode({opening_flags}) AS is_opening")
        .selectExpr(
            "symbol",
            f"unix_micros(ts) - IF(is_opening, {lookback * MICROS_PER_SECOND}L, 0L) AS instant",
            "IF(is_opening, 0, 1) AS trades",
            "IF(is_opening, 0D, volume) AS volume",
            "IF(is_opening, 0D, price * volume) AS turnover",
            "is_opening",
            "anomaly_prediction = 1 AND NOT is_opening AS is_closing",
        )
        .selectExpr("*", f"{floor_div('instant', MICROS_PER_SECOND)} AS second")
    )


def _running_sums(
    df: DataFrame,
    partition_by: str,
    order_by: str,
    before_suffix: str,
    after_suffix: str,
) -> DataFrame:
    """Return boundary rows with the sums of the preceding and following rows in their partition."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    sum_exprs = [
        f"coalesce(sum({name}) OVER (PARTITION BY symbol, {partition_by} ORDER BY {order_by} {direction}"
        f" {frame}), 0) AS {name}_{suffix}"
        for direction, suffix in (("ASC", before_suffix), ("DESC", after_suffix))
        for name in _MEASURES
    ]
    return df.selectExpr("*", *sum_exprs).filter(_IS_BOUNDARY)


def prior_sums(scored: DataFrame, lookback: int) -> DataFrame:
    """Sum the trades in the lookback window for each anomaly's `symbol` and `ts`."""
    events = _build_window_events(scored, lookback)
    second_totals = aggregate(events, ["symbol", "second"], **_TOTALS).selectExpr(
        "*", f"{floor_div('second', lookback)} AS span"
    )
    boundary_seconds = materialize(
        _running_sums(second_totals, "span", "second", "earlier", "later").drop(
            *_TOTALS
        )
    )

    # Only seconds that contain a window boundary need sub-second aggregation.
    events = events.join(boundary_seconds, ["symbol", "second"], "left_semi")
    instant_totals = aggregate(events, ["symbol", "second", "instant"], **_TOTALS)
    boundaries = _running_sums(instant_totals, "second", "instant", "before", "after")

    partial_sums = (
        boundaries.join(boundary_seconds, ["symbol", "second"])
        .selectExpr("*", "explode(array(true, false)) AS opens")
        .filter("IF(opens, is_opening, is_closing)")
    )
    sum_exprs = {}
    for name in _MEASURES:
        opening_sum = f"{name} + {name}_after + {name}_later"
        closing_sum = f"{name}_earlier + {name}_before"
        sum_exprs[f"prior_{name}"] = f"sum(IF(opens, {opening_sum}, {closing_sum}))"
    anomaly_time = (
        f"timestamp_micros(instant + IF(opens, {lookback * MICROS_PER_SECOND}L, 0L))"
    )
    return aggregate(partial_sums, ["symbol", f"{anomaly_time} AS ts"], **sum_exprs)


def with_market_context(scored: DataFrame, lookback: int = 5 * MINUTE) -> DataFrame:
    """Return each anomaly with the count, volume and VWAP of its symbol's preceding trades.

    `scored` is scanned three times, so it should be materialized.
    """
    # Materializing one side lets AQE split a skewed timestamp that has many anomalies.
    joined = filter_anomalies(scored).join(
        materialize(prior_sums(scored, lookback)), ["symbol", "ts"]
    )
    return joined.selectExpr(
        "* EXCEPT (prior_turnover)",
        "try_divide(prior_turnover, prior_volume) AS prior_price",
    )
