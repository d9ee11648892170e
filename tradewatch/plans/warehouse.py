"""Queries that inspect staged files and load or update SQL tables."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tradewatch.functions.literals import nested_literal
from tradewatch.jobs import loading, modelling, review
from tradewatch.model import Model
from tradewatch.operators.columns import alias_columns
from tradewatch.operators.features import encode
from tradewatch.operators.scoring import SCORE_COLUMNS, score
from tradewatch.plans import inputs
from tradewatch.plans.scoring import score_saved_model
from tradewatch.sources import catalog, models, stage, tables
from tradewatch.streaming import run, stage_loads
from tradewatch.workspace import materialize, generate_run_subdir_path

PREVIEW_ROWS = 50

log = logging.getLogger(__name__)


def _stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "stage_files")


def list_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged files with their size and modification time."""
    return stage.select_file_metadata(_stage(spark, data_dir))


def infer_stage_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the columns of the staged files to reveal name and type mismatches."""
    observation = Observation()
    footers = stage.read_footers(_stage(spark, data_dir))
    materialized_df = materialize(
        footers.observe(
            observation, *alias_columns(unreadable="count_if(columns IS NULL)")
        )
    )
    log.info("Skipped %d unreadable files", observation.get["unreadable"])
    return stage.describe_columns(materialized_df)


def create_table_from_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the empty table `stage_template` from the staged files' schema, and describe it."""
    template = loading.create_table(_stage(spark, data_dir), "stage_template")
    dtypes = spark.table("stage_template").dtypes if template.schema.fields else []
    columns = [
        {"column_name": name, "column_type": dtype.lower()} for name, dtype in dtypes
    ]
    return spark.range(1, numPartitions=1).selectExpr(
        f"{nested_literal(columns, 'array<struct<column_name:string,column_type:string>>')} AS template",
        f"{template.readable_files}L AS readable_files",
        f"{template.skipped_files}L AS skipped_files",
    )


def load_stage_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the table `staged_trades` with the staged rows, skipping bad files and rows."""
    catalog.create_or_replace_table(
        spark, "staged_trades", StructType.fromDDL(loading.TRADE_TABLE_SCHEMA)
    )
    loading.load_by_name(_stage(spark, data_dir), "staged_trades")
    return spark.table("staged_trades")


def load_new_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load each staged file exactly once, and return the load history."""
    work_dir = generate_run_subdir_path(spark, "stage-loads")
    files = tables.stream_table(spark, data_dir, "stage_files")
    run(
        stage_loads.load_new_files(
            files, StructType.fromDDL(loading.TRADE_TABLE_SCHEMA), work_dir
        )
    )
    return stage_loads.read_history(spark, work_dir)


def _export(trades: DataFrame, model: Model) -> str:
    """Write `trades` with features and scores to a new Parquet directory and return its path."""
    location = generate_run_subdir_path(trades.sparkSession, "scored")
    scored = encode(score(trades, model), model.space).selectExpr(
        "line_id",
        "price",
        "volume",
        "side",
        "symbol",
        "`timestamp`",
        "hour_of_day",
        "day_of_week",
        "side_index",
        "symbol_index",
        "features_array",
        *SCORE_COLUMNS,
    )
    scored.write.parquet(location)
    return location


def load_scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scored trades as Parquet and load the export into the table `scored_trades`."""
    location = _export(
        inputs.trades(spark, data_dir), inputs.load_latest_model(spark, data_dir)
    )
    loading.load_folder(spark, location, "scored_trades")
    return spark.table("scored_trades")


def monitor_loaded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review the table `monitored_trades` after each of two loads, and rank its anomalies.

    The first load contains the trades ingested before the latest model was saved. Each anomaly
    triggers one alert, in the first review that detects it.
    """
    table = "monitored_trades"
    alerts_path = generate_run_subdir_path(spark, "alerts")
    trades = inputs.trades(spark, data_dir)
    model = inputs.load_latest_model(spark, data_dir)
    initial_load_condition = f"landed_at < timestamp_micros({model.saved_at_us}L)"
    loading.load_folder(
        spark, _export(trades.filter(initial_load_condition), model), table
    )
    review.review(spark, table, alerts_path)
    spark.read.parquet(
        _export(trades.filter(f"NOT {initial_load_condition}"), model)
    ).write.insertInto(table)
    return review.review_and_rank(spark, table, alerts_path).select(
        *("anomaly_rank", "line_id", "symbol", "side", "price", "volume", "timestamp"),
        *("cluster", "anomaly_score", "alerted_in"),
    )


def preview_scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scored trades and preview 50 rows through the view `scored_export`."""
    location = generate_run_subdir_path(spark, "scored")
    scored = score_saved_model(spark, data_dir)
    scored.write.parquet(location)
    catalog.register_location(spark, "scored_export", location, scored.schema)
    return spark.sql(f"SELECT * FROM scored_export LIMIT {PREVIEW_ROWS}")


def rescore_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore recent trades with the latest model and upsert them into the score table.

    The table is first seeded with the previous model's scores for the trades ingested before the
    latest model was saved.
    """
    latest_model, *previous_models = models.load_latest(
        spark, inputs.models_path(data_dir), 2
    )
    trades = inputs.trades(spark, data_dir)
    table = modelling.open_score_table(
        spark, generate_run_subdir_path(spark, "score-table")
    )
    if previous_models:
        historical_trades = trades.filter(
            f"landed_at < timestamp_micros({latest_model.saved_at_us}L)"
        )
        modelling.upsert_scores(historical_trades, previous_models[0], table)
    modelling.rescore(trades, latest_model, table)
    return table.read().drop("landed_date")
