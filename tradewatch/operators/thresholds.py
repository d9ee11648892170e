"""Alternatives to the anomaly threshold stored in the model."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from tradewatch import defaults
from tradewatch.bounded import broadcast_if_small
from tradewatch.functions.clock import utc_date
from tradewatch.functions.literals import nested_literal, number
from tradewatch.operators.columns import aggregate, alias_columns
from tradewatch.operators.quantiles import exact_quantiles, coalesce_to_parallelism
from tradewatch.operators.scoring import flag_anomalies

# Number and accuracy of the evenly spaced quantiles that summarise each day's scores. Together
# they keep the rank error of any union of days under 0.001. A power of two keeps ranks exact.
SUMMARY_POINTS = 2048
SUMMARY_ACCURACY = 4000


def flag_by_quantile(
    scored: DataFrame, quantile: float = defaults.ANOMALY_QUANTILE
) -> DataFrame:
    """Flag trades using the exact score quantile as the threshold. Scans `scored` several times."""
    thresholds = exact_quantiles(scored, "anomaly_score", quantile)
    return flag_anomalies(scored, thresholds.get(0, float("inf")))


def top_by_symbol(
    scored: DataFrame, quantile: float = defaults.ANOMALY_QUANTILE
) -> DataFrame:
    """Keep trades at or above their symbol's exact score quantile, added as `symbol_threshold`."""
    thresholds = exact_quantiles(scored, "anomaly_score", quantile, by="symbol")
    threshold_expr = f"{nested_literal(thresholds, 'map<string,double>')}[symbol] AS symbol_threshold"
    return scored.selectExpr("*", threshold_expr).filter(
        "anomaly_score >= symbol_threshold"
    )


def estimate_thresholds(
    scored: DataFrame,
    accuracies: Sequence[int] = (100, 1000, 10000),
    quantile: float = defaults.ANOMALY_QUANTILE,
) -> DataFrame:
    """Return the approximate quantile and flagged trade count at each accuracy (1 / rank error)."""
    quantile_exprs = [
        f"percentile_approx(anomaly_score, {number(quantile)}, {a})" for a in accuracies
    ]
    thresholds = [
        number(value or 0)
        for value in coalesce_to_parallelism(scored).selectExpr(*quantile_exprs).first()
    ]
    estimate_structs = ", ".join(
        f"struct({accuracy} AS accuracy, count(*) AS trades, {threshold} AS threshold,"
        f" count_if(anomaly_score >= {threshold}) AS flagged_trades)"
        for accuracy, threshold in zip(accuracies, thresholds)
    )
    estimates = scored.agg(*alias_columns(estimates=f"array({estimate_structs})"))
    return estimates.selectExpr("inline(estimates)").filter("trades > 0")


def rolling_daily_thresholds(
    scored: DataFrame,
    lookback_days: int = 7,
    quantile: float = defaults.ANOMALY_QUANTILE,
) -> DataFrame:
    """Compute each date's threshold from the preceding `lookback_days` and count flagged trades.

    Each score is added only to its own date's quantile sketch. The daily summaries are then merged,
    with each point weighted by the number of scores it represents.
    """
    daily_scores = scored.selectExpr(f"{utc_date('ts')} AS trade_date", "anomaly_score")
    levels = nested_literal(
        [(i + 1) / SUMMARY_POINTS for i in range(SUMMARY_POINTS)], "array<double>"
    )
    summaries = aggregate(
        daily_scores,
        ["trade_date"],
        size="count(*)",
        points=f"percentile_approx(anomaly_score, {levels}, {SUMMARY_ACCURACY})",
    )

    def build_rank_expr(point: str) -> str:
        return f"(({point}) * size + {SUMMARY_POINTS - 1}) div {SUMMARY_POINTS}"

    cumulative_weights = (
        summaries.selectExpr(
            "trade_date", "size", "posexplode(points) AS (point, score)"
        )
        .selectExpr(
            "*",
            f"{build_rank_expr('point + 1')} - {build_rank_expr('point')} AS weight",
        )
        .filter("weight > 0")
        .selectExpr("*", f"explode(sequence(1, {lookback_days})) AS age")
        .selectExpr("date_add(trade_date, age) AS trade_date", "score", "weight")
        .selectExpr(
            "trade_date",
            "score",
            "sum(weight) OVER (PARTITION BY trade_date ORDER BY score) AS reached",
            "sum(weight) OVER (PARTITION BY trade_date) AS total",
        )
    )
    fraction = Fraction(str(quantile))
    thresholds = aggregate(
        cumulative_weights.filter(
            f"reached * {fraction.denominator} >= total * {fraction.numerator}"
        ),
        ["trade_date"],
        history_trades="max(total)",
        threshold="min(score)",
    )
    return aggregate(
        daily_scores.join(broadcast_if_small(thresholds), "trade_date", "left"),
        ["trade_date"],
        trades="count(*)",
        history_trades="coalesce(max(history_trades), 0)",
        threshold="max(threshold)",
        flagged_trades="sum(int(anomaly_score >= threshold))",
    )
