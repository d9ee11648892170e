"""Shared input readers for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from tradewatch.model import Model
from tradewatch.operators.scoring import score
from tradewatch.operators.validation import clean
from tradewatch.sources import models, tables
from tradewatch.sources.topics import FolderTopic


def raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table, with the five trade fields as unvalidated strings."""
    return tables.to_trade_messages(tables.read_table(spark, data_dir, "raw_trades"))


def raw_trade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `raw_trades` as a stream, starting from the beginning."""
    return tables.to_trade_messages(tables.stream_table(spark, data_dir, "raw_trades"))


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw trades, keeping `line_id` and `landed_at`."""
    return clean(raw_trades(spark, data_dir))


def trade_topic(data_dir: str) -> FolderTopic:
    """Return a file-based topic containing the captured trade topic records."""
    return FolderTopic(tables.table_path(data_dir, "topic_records"))


def models_path(data_dir: str) -> str:
    """Return the path of the saved models table."""
    return tables.table_path(data_dir, "saved_models")


def load_latest_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the saved model with the highest ID."""
    return models.load_newest(spark, models_path(data_dir))


def scored_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean trades, scored and flagged by the latest saved model."""
    return score(trades(spark, data_dir), load_latest_model(spark, data_dir))
