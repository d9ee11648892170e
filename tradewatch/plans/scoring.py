"""Queries that score trades with saved models and evaluate those models and their thresholds."""

from pyspark.sql import DataFrame, SparkSession

from tradewatch.operators import diagnostics, thresholds
from tradewatch.operators.scoring import (
    SCORE_COLUMNS,
    filter_anomalies,
    score,
    score_as_of,
)
from tradewatch.plans import inputs
from tradewatch.sources import models
from tradewatch.workspace import materialize


def _stored_scores(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialise the scores as a narrow table for multi-pass threshold computations."""
    return materialize(
        inputs.scored_trades(spark, data_dir).selectExpr(*columns, "anomaly_score")
    )


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and flag every clean trade with the latest saved model, without refitting."""
    scored = inputs.scored_trades(spark, data_dir)
    return scored.selectExpr(
        "line_id", "symbol", "side", "price", "volume", "ts", *SCORE_COLUMNS
    )


def score_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce past predictions by scoring each trade with the model current at its event time."""
    saved_models = models.load_all(spark, inputs.models_path(data_dir))
    scored = score_as_of(inputs.trades(spark, data_dir), saved_models)
    return scored.selectExpr("line_id", "symbol", "ts", "model_id", *SCORE_COLUMNS)


def score_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 99th percentile at three accuracies, and count the trades each would flag."""
    return thresholds.estimate_thresholds(_stored_scores(spark, data_dir))


def flag_top_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the top 1% of all scores by their exact 99th percentile."""
    return thresholds.flag_by_quantile(
        _stored_scores(spark, data_dir, "line_id", "symbol")
    )


def flag_top_percent_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 1% of scores per symbol, so that no single symbol dominates the results."""
    model_flag_expr = "anomaly_prediction = 1 AS flagged_by_model"
    top_trades = thresholds.top_by_symbol(
        _stored_scores(spark, data_dir, "line_id", "symbol", model_flag_expr)
    )
    return top_trades.selectExpr("* EXCEPT (flagged_by_model)", "flagged_by_model")


def rolling_threshold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's top 1% threshold from the preceding week, and count flagged trades."""
    return thresholds.rolling_daily_thresholds(_stored_scores(spark, data_dir, "ts"))


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each anomaly by breaking its distance down into per-feature contributions."""
    model = inputs.load_latest_model(spark, data_dir)
    anomalies = filter_anomalies(score(inputs.trades(spark, data_dir), model))
    return diagnostics.explain(anomalies, model).selectExpr(
        "line_id", "symbol", "cluster", "anomaly_score", "shares", "main_feature"
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest all saved models on the same trades, with the latest model's flags as the baseline."""
    saved_models = models.load_all(spark, inputs.models_path(data_dir))
    return diagnostics.compare_models(inputs.trades(spark, data_dir), saved_models)


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latest model's cluster separation with the silhouette score."""
    model = inputs.load_latest_model(spark, data_dir)
    return diagnostics.silhouette(inputs.trades(spark, data_dir), model)


def cluster_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily scores, anomaly rate and cluster shares to detect drift that needs retraining."""
    model = inputs.load_latest_model(spark, data_dir)
    return diagnostics.daily_drift(score(inputs.trades(spark, data_dir), model), model)
