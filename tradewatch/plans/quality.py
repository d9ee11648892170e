"""Cleaning and data quality queries on the raw zone."""

from pyspark.sql import DataFrame, SparkSession

from tradewatch.jobs import cleaning
from tradewatch.operators import raw_files, reconciliation, validation
from tradewatch.operators.validation import CLEAN_FIELDS
from tradewatch.plans import inputs
from tradewatch.sources import tables
from tradewatch.streaming import ingest, run
from tradewatch.workspace import generate_run_subdir_path


def _raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "raw_objects")


def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate raw trades, producing the input for training, scoring and analytics."""
    return inputs.trades(spark, data_dir).drop("landed_at")


def quarantine_rejected_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that fail validation, with all their failed rules."""
    rejected = validation.get_rejected_rows(
        inputs.raw_trades(spark, data_dir).drop("landed_at")
    )
    quarantine_rows = rejected.withColumnRenamed("timestamp", "timestamp_text")
    return cleaning.quarantine(
        quarantine_rows, generate_run_subdir_path(spark, "rejected-trades")
    )


def validation_report_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows, rejected rows (by first failed rule) and clean rows per landing date."""
    return validation.daily_report(inputs.raw_trades(spark, data_dir))


def replay_with_new_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess all history into a new zone, validating against listed products and minimum sizes."""
    history = inputs.raw_trade_stream(spark, data_dir).drop("landed_at")
    products = tables.read_table(spark, data_dir, "products")
    return cleaning.replay(
        history, products, generate_run_subdir_path(spark, "replays")
    )


def repeated_trades_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate trades to measure the impact of resent messages."""
    return reconciliation.find_duplicate_trades(inputs.trades(spark, data_dir))


def landing_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion latency quantiles per landing date and symbol."""
    return reconciliation.landing_delays(inputs.trades(spark, data_dir))


def infer_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types in the raw files to detect schema drift."""
    return raw_files.infer_fields(raw_files.split_lines(_raw_files(spark, data_dir)))


def audit_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw file's corrupt, rejected and clean lines, to trace bad data to its source."""
    return raw_files.audit_files(_raw_files(spark, data_dir))


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small raw files into a few large files per day, and read their lines back."""
    return cleaning.compact(
        _raw_files(spark, data_dir), generate_run_subdir_path(spark, "compacted")
    )


def clean_new_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally clean new raw files into a zone partitioned by trade date, and read it back."""
    output_dir = generate_run_subdir_path(spark, "dated-zone")
    lines = raw_files.split_lines(tables.stream_table(spark, data_dir, "raw_objects"))
    run(ingest.clean_new_files(lines, f"{output_dir}/clean", f"{output_dir}/progress"))
    clean_zone = ingest.read_partitioned_clean_zone(spark, f"{output_dir}/clean")
    return clean_zone.select("object_key", "trade_date", *CLEAN_FIELDS)
