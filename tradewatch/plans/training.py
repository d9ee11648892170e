"""Feature engineering and model training queries. They return no rows without training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradewatch.functions.clock import DAY, period_index
from tradewatch.functions.literals import number
from tradewatch.jobs import ml_pipeline, modelling
from tradewatch.model import Model
from tradewatch.operators import diagnostics, features
from tradewatch.operators.scoring import (
    flag_anomalies,
    score,
    score_with_all_models,
    with_center,
)
from tradewatch.operators.training import (
    NoTradesError,
    TrainingSettings,
    Trainer,
    trainer,
)
from tradewatch.operators.validation import DEFAULT_RULES, clean, enforce_types
from tradewatch.plans import inputs
from tradewatch.plans.results import with_output_schema
from tradewatch.sources import models, zones
from tradewatch.streaming import daily_centers
from tradewatch.streaming.inbox import Inbox
from tradewatch.workspace import cached, materialize, generate_run_subdir_path

HELD_OUT_DAYS = 3
CLUSTER_COUNTS = range(2, 9)

_SCORED_VECTOR_DDL = "features_array array<double>, cluster int, center array<double>, anomaly_score double"
_FLAG_DDL = "anomaly_prediction int"
_CENTER_DDL = "cluster int, center array<double>"


def _save_and_reload(spark: SparkSession, fitted: Sequence[Model]) -> list[Model]:
    return modelling.save_and_reload(
        spark, fitted, generate_run_subdir_path(spark, "model")
    )


def _scored_vectors(trades: DataFrame, model: Model) -> DataFrame:
    return with_center(features.encode(score(trades, model), model.space), [model])


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the side and symbol indexes that determine the layout of the feature vector."""
    return features.build_label_indexes(inputs.trades(spark, data_dir))


def trade_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every trade with a valid timestamp, price and volume, even with unseen categories."""
    feature_space = features.Profile.of(inputs.trades(spark, data_dir)).space()
    rules = DEFAULT_RULES.conditions()
    valid_df = enforce_types(inputs.raw_trades(spark, data_dir)).filter(
        " AND ".join(rules[name] for name in ("timestamp", "price", "volume"))
    )
    return features.encode(valid_df, feature_space).selectExpr(
        "line_id",
        "hour_of_day",
        "day_of_week",
        "side_index",
        "symbol_index",
        "side_ohe",
        "symbol_ohe",
        "features_array",
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each feature to show which ones dominate the distance."""
    return diagnostics.feature_statistics(inputs.trades(spark, data_dir))


@with_output_schema("line_id bigint", _SCORED_VECTOR_DDL, _FLAG_DDL)
def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean zone, train on it, flag the top 1%, and return the saved scores."""
    work_dir = generate_run_subdir_path(spark, "training")
    trades = inputs.trades(spark, data_dir)
    zones.overwrite_clean_zone(trades, f"{work_dir}/clean", "line_id")
    report = modelling.train(
        spark, f"{work_dir}/clean", f"{work_dir}/models", id_column="line_id"
    )
    model = models.load_newest(spark, report.model_path)
    return with_center(spark.read.parquet(report.scored_path), [model])


@with_output_schema("line_id bigint", _SCORED_VECTOR_DDL, _FLAG_DDL)
def train_and_score_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and flag anomalies on standardised features, so that price does not dominate."""
    trades = inputs.trades(spark, data_dir)
    with trainer(trades, TrainingSettings(scaled=True)) as model_trainer:
        [model] = _save_and_reload(spark, [model_trainer.fit()])
    return _scored_vectors(trades, model)


@with_output_schema("line_id bigint, symbol string", _SCORED_VECTOR_DDL, _FLAG_DDL)
def train_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and threshold per symbol, and score each trade with its symbol's model."""
    trades = inputs.trades(spark, data_dir)
    with trainer(trades) as model_trainer:
        symbol_models = _save_and_reload(spark, model_trainer.fit_per_symbol())
    scored = features.encode(
        score_with_all_models(trades, symbol_models), symbol_models[0].space
    )
    return with_center(scored, symbol_models, "model")


@with_output_schema("line_id bigint", _SCORED_VECTOR_DDL, _FLAG_DDL)
def train_with_mllib(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a Spark ML `PipelineModel`, then reload it and score the trades."""
    trades = inputs.trades(spark, data_dir)
    path = generate_run_subdir_path(spark, "ml-model")
    ml_pipeline.fit_and_save(trades, path)
    pipeline_model, model = ml_pipeline.load(spark, path)
    return with_center(ml_pipeline.transform(trades, pipeline_model, model), [model])


@with_output_schema(
    "line_id bigint, held_out boolean",
    _SCORED_VECTOR_DDL,
    "threshold double",
    _FLAG_DDL,
)
def score_held_out_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all but the last three days, then score every trade with the reloaded model."""
    trades = features.with_time_features(inputs.trades(spark, data_dir))
    trades_with_day = trades.selectExpr("*", f"{period_index('ts', DAY)} AS day")
    with cached(trades_with_day.selectExpr(*features.MODEL_INPUTS, "day")) as points:
        last_day = points.selectExpr("coalesce(max(day), 0)").first()[0]
        holdout_condition = f"day > {last_day - HELD_OUT_DAYS}"
        [model] = _save_and_reload(
            spark, [Trainer(points.filter(f"NOT {holdout_condition}")).fit()]
        )
    scored = _scored_vectors(
        trades_with_day.selectExpr("*", f"{holdout_condition} AS held_out"), model
    )
    return flag_anomalies(scored, model.threshold)


@with_output_schema(_CENTER_DDL, "trades bigint, squared_distance double")
def fit_cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a five-cluster model; return cluster centres, sizes and squared distances."""
    with trainer(inputs.trades(spark, data_dir)) as model_trainer:
        [model] = _save_and_reload(spark, [model_trainer.fit()])
        return materialize(diagnostics.cluster_sizes(model_trainer.points, model))


@with_output_schema(
    "k int, centers array<array<double>>",
    "squared_distance double, separation double, chosen boolean",
)
def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models for k = 2 to 8 in shared scans, and select the k with the best separation."""
    with trainer(inputs.trades(spark, data_dir)) as model_trainer:
        candidates = model_trainer.fit_centers(CLUSTER_COUNTS)
        valid_models = [
            model
            for k, model in zip(CLUSTER_COUNTS, candidates)
            if len(model.centers) == k
        ]
        if not valid_models:
            raise NoTradesError("All trades are alike, so there is nothing to compare.")
        return materialize(
            diagnostics.compare_cluster_counts(model_trainer.points, valid_models)
        )


def refit_from_saved_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start training from the latest model's centres, so that cluster IDs stay stable.

    The result is saved as the latest model in a new table that also contains all previous models.
    """
    history = models.load_all(spark, inputs.models_path(data_dir))
    path = generate_run_subdir_path(spark, "models")
    models.save(spark, history, path)
    with trainer(inputs.trades(spark, data_dir)) as model_trainer:
        model = models.add(spark, model_trainer.refit(history[-1]), path)
        return materialize(diagnostics.cluster_sizes(model_trainer.points, model))


@with_output_schema(
    _CENTER_DDL, "kept_trades bigint, left_out_trades bigint, threshold double"
)
def refit_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain five times excluding the top 1% of scores, so outliers do not skew the centres."""
    initial_model = inputs.load_latest_model(spark, data_dir)
    with trainer(inputs.trades(spark, data_dir)) as model_trainer:
        fit_result = model_trainer.refit_without_outliers(initial_model)
        clusters = diagnostics.aggregate_by_cluster(
            score(model_trainer.points, fit_result.before_last_move),
            fit_result.model,
            kept_trades="count_if(anomaly_prediction = 0)",
            left_out_trades="count_if(anomaly_prediction = 1)",
        )
        return materialize(
            clusters.selectExpr(
                "*", f"{number(fit_result.model.threshold)} AS threshold"
            )
        )


def update_centers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the latest model's centres once per ingestion date and return their daily history."""
    work_dir = generate_run_subdir_path(spark, "daily-centers")
    raw_df = inputs.raw_trades(spark, data_dir)
    initial_model = inputs.load_latest_model(spark, data_dir)
    inbox = Inbox(spark, f"{work_dir}/inbox", raw_df.schema)
    centers_writer = daily_centers.update_centers(
        clean(inbox.stream()), initial_model, work_dir
    )
    inbox.feed(centers_writer, raw_df, ["landed_at", "line_id"])
    return daily_centers.read_history(spark, work_dir)
