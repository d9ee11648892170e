"""Dashboard metrics for scored trades.

All aggregations use map-side partial aggregation, so a hot symbol or minute does not skew the
shuffle. Window functions run only on rows that are already aggregated by period.
"""

from pyspark.sql import DataFrame

from tradewatch.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_start,
    add_seconds,
    utc_date,
)
from tradewatch.operators.columns import aggregate, alias_columns

# This percentile_approx accuracy keeps the relative rank error of charted quantiles under 0.001.
CHART_ACCURACY = 2000

_COUNTS = {
    "trades": "count(*)",
    "anomalies": "sum(anomaly_prediction)",
    "anomaly_rate": "sum(anomaly_prediction) / count(*)",
}


def summarize_clusters(scored: DataFrame) -> DataFrame:
    """Return summary metrics per cluster, with the grand total as cluster -1."""
    totals = scored.rollup("cluster").agg(
        *alias_columns(
            **_COUNTS, mean_score="avg(anomaly_score)", max_score="max(anomaly_score)"
        )
    )
    return totals.selectExpr("coalesce(cluster, -1) AS cluster", "* EXCEPT (cluster)")


def summarize_by_symbol(scored: DataFrame) -> DataFrame:
    """Return trading activity, price range, volume-weighted price and anomaly rate per symbol."""
    return aggregate(
        scored,
        ["symbol"],
        trades="count(*)",
        buy_trades="count_if(side = 'buy')",
        total_volume="sum(volume)",
        min_price="min(price)",
        max_price="max(price)",
        weighted_price="sum(price * volume) / sum(volume)",
        anomalies=_COUNTS["anomalies"],
        anomaly_rate=_COUNTS["anomaly_rate"],
        max_score="max(anomaly_score)",
    )


def summarize_by_time_of_day(scored: DataFrame) -> DataFrame:
    """Return anomaly metrics per weekday and hour, with hourly subtotals as weekday 0."""
    totals = scored.groupingSets(
        [["day_of_week", "hour_of_day"], ["hour_of_day"]], "day_of_week", "hour_of_day"
    ).agg(*alias_columns(**_COUNTS, mean_score="avg(anomaly_score)"))
    return totals.selectExpr(
        "coalesce(day_of_week, 0) AS day_of_week", "* EXCEPT (day_of_week)"
    )


def build_candles(scored: DataFrame) -> DataFrame:
    """Build one-minute OHLCV candles per symbol, breaking timestamp ties by `line_id`.

    Time and id are packed into one decimal, because a struct key would make Spark sort all trades.
    """
    sort_key = f"CAST(pmod(unix_micros(ts), {MINUTE * MICROS_PER_SECOND}) AS DECIMAL(8)) * {2**64}BD + line_id"
    return aggregate(
        scored,
        ["symbol", f"{period_start('ts', MINUTE)} AS minute_start"],
        open_price=f"min_by(price, {sort_key})",
        high_price="max(price)",
        low_price="min(price)",
        close_price=f"max_by(price, {sort_key})",
        total_volume="sum(volume)",
        trades="count(*)",
        anomalies=_COUNTS["anomalies"],
    )


def daily_score_quantiles(scored: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum score per symbol and UTC date."""
    quantiles = (
        f"percentile_approx(anomaly_score, array(0.5D, 0.9D, 0.99D), {CHART_ACCURACY})"
    )
    return aggregate(
        scored,
        ["symbol", f"{utc_date('ts')} AS trade_date"],
        trades="count(*)",
        p50_score=f"{quantiles}[0]",
        p90_score=f"{quantiles}[1]",
        p99_score=f"{quantiles}[2]",
        max_score="max(anomaly_score)",
    )


def _aggregate_by_period(
    scored: DataFrame, period_seconds: int, period_column: str
) -> DataFrame:
    return aggregate(
        scored,
        ["symbol", f"{period_start('ts', period_seconds)} AS {period_column}"],
        trades="count(*)",
        anomalies=_COUNTS["anomalies"],
        max_score="max(anomaly_score)",
    )


def sliding_window_stats(
    scored: DataFrame, length: int = HOUR, slide: int = 15 * MINUTE
) -> DataFrame:
    """Return trade counts and anomaly metrics per symbol and sliding window.

    Windows last `length` seconds and start every `slide` seconds. Trades are pre-aggregated per
    slide interval, so only the aggregates are exploded across overlapping windows.
    """
    if length % slide:
        raise ValueError("The length of a window must be a multiple of its slide.")
    slide_totals = _aggregate_by_period(scored, slide, "slide_start").selectExpr(
        "*", f"explode(sequence(0, {length - slide}, {slide})) AS lead_time"
    )
    return aggregate(
        slide_totals,
        [
            "symbol",
            f"{add_seconds('slide_start', '-lead_time')} AS window_start",
            f"{add_seconds('slide_start', f'{length} - lead_time')} AS window_end",
        ],
        trades="sum(trades)",
        anomalies="sum(anomalies)",
        anomaly_rate="sum(anomalies) / sum(trades)",
        max_score="max(max_score)",
    )


def rate_alerts(
    scored: DataFrame, baseline_hours: int = 24, factor: int = 3
) -> DataFrame:
    """Flag the hours in which a symbol's anomaly rate exceeds `factor` times its trailing baseline.

    Rates are compared by cross-multiplying the counts, using decimals to avoid overflow.
    """
    baseline_window = (
        "OVER (PARTITION BY symbol ORDER BY unix_seconds(hour_start)"
        f" RANGE BETWEEN {baseline_hours * HOUR} PRECEDING AND {HOUR} PRECEDING)"
    )
    hourly_totals = _aggregate_by_period(scored, HOUR, "hour_start").selectExpr(
        "* EXCEPT (max_score)",
        f"coalesce(sum(trades) {baseline_window}, 0) AS baseline_trades",
        f"coalesce(sum(anomalies) {baseline_window}, 0) AS baseline_anomalies",
    )
    current_term = "CAST(anomalies AS DECIMAL(18)) * baseline_trades"
    baseline_term = "CAST(baseline_anomalies AS DECIMAL(18)) * trades"
    return hourly_totals.selectExpr(
        "*", f"{current_term} > {factor} * {baseline_term} AS alert"
    )
