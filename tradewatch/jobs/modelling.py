"""Jobs that train models and write or update the scores of stored trades."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradewatch.functions.clock import DAY, MICROS_PER_SECOND, utc_date
from tradewatch.model import Model
from tradewatch.operators.features import encode, training_rows
from tradewatch.operators.scoring import SCORE_COLUMNS, score
from tradewatch.operators.training import DEFAULT_SETTINGS, TrainingSettings, trainer
from tradewatch.sources import models, storage, zones
from tradewatch.sources.daily_table import DailyTable
from tradewatch.sources.sinks import overwrite_writer

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingReport:
    """The row count, anomaly threshold and output paths of a training run."""

    training_rows: int
    threshold: float
    model_path: str
    scored_path: str


def write_scored(
    trades: DataFrame, active_models: Sequence[Model], scored_path: str
) -> None:
    """Overwrite a Parquet directory with `trades` and their features, cluster, score and flag.

    `active_models` holds one model for all markets, or one per market with the same features.
    """
    scored = encode(score(trades, *active_models), active_models[0].space)
    output_df = scored.selectExpr(
        f"* EXCEPT ({', '.join(SCORE_COLUMNS)})", *SCORE_COLUMNS
    )
    overwrite_writer(output_df, scored_path).parquet(scored_path)


def train(
    spark: SparkSession,
    clean_path: str,
    model_path: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    id_column: str | None = None,
    file_format: str = "json",
) -> TrainingReport:
    """Fit a model on the clean zone and score its trades. Only the six model inputs are cached.

    Overwrites `<model_path>/model` and `<model_path>/scored_data`, kept as siblings so that writing
    one never deletes the other. If the zone is empty, raises `NoTradesError` and changes neither.
    """
    storage.validate_no_path_overlap(spark, model_path, clean_path)
    saved_path = f"{model_path}/model"
    scored_path = f"{model_path}/scored_data"
    trades = training_rows(
        zones.read_clean_zone(spark, clean_path, id_column, file_format)
    )
    with trainer(trades, settings) as model_trainer:
        [model] = models.save(spark, [model_trainer.fit()], saved_path)
    write_scored(trades, [model], scored_path)
    report = TrainingReport(
        model_trainer.profile.trades, model.threshold, saved_path, scored_path
    )
    log.info("Trained on %s: %s", clean_path, report)
    return report


def save_and_reload(
    spark: SparkSession, fitted_models: Sequence[Model], path: str
) -> list[Model]:
    """Overwrite the models at `path` and reload them, so callers use exactly what was persisted."""
    models.save(spark, fitted_models, path)
    return models.load_all(spark, path)


def retrain(
    trades: DataFrame, models_path: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> Model:
    """Refit the active models on `trades`, save them as new versions, and return the latest."""
    spark = trades.sparkSession
    with trainer(trades, settings) as model_trainer:
        refitted_models = [
            model_trainer.refit(model)
            for model in models.load_active(spark, models_path)
        ]
    return models.add_all(spark, refitted_models, models_path)[-1]


def open_score_table(spark: SparkSession, path: str) -> DailyTable:
    """Open the `upsert_scores` table, partitioned by ingestion date, which never changes for a row."""
    return DailyTable(spark, path, "landed_date")


def upsert_scores(trades: DataFrame, model: Model, table: DailyTable) -> None:
    """Score `trades` and upsert them by `line_id`, preserving each row's `first_prediction`."""
    updates = score(trades, model).selectExpr(
        "line_id",
        "symbol",
        "ts",
        f"{model.model_id}L AS model_id",
        *SCORE_COLUMNS,
        "anomaly_prediction AS first_prediction",
        f"{utc_date('landed_at')} AS landed_date",
    )
    table.upsert(updates, key="line_id", keep=["first_prediction"])


def rescore(
    trades: DataFrame, model: Model, table: DailyTable, lookback: int = DAY
) -> None:
    """Rescore and upsert trades ingested since `lookback` seconds before a new model was saved."""
    cutoff_us = model.saved_at_us - lookback * MICROS_PER_SECOND
    upsert_scores(
        trades.filter(f"landed_at >= timestamp_micros({cutoff_us}L)"), model, table
    )
