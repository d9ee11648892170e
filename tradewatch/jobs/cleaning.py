"""Jobs that build the clean zone from the raw zone and maintain the raw zone."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from tradewatch.bounded import fetch
from tradewatch.functions.clock import utc_date
from tradewatch.operators import raw_files
from tradewatch.operators.columns import alias_columns
from tradewatch.operators.decoding import decode_lines
from tradewatch.operators.validation import (
    DEFAULT_RULES,
    ValidationRules,
    clean,
    clean_by_listing,
)
from tradewatch.sources import storage, zones
from tradewatch.sources.sinks import file_sink, overwrite_writer
from tradewatch.streaming import run

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    """The raw schema and counts of raw lines, corrupt lines (not JSON objects) and clean rows."""

    raw_schema: str
    raw_lines: int
    corrupt_lines: int
    clean_rows: int


def rebuild_clean_zone(
    spark: SparkSession,
    raw_path: str,
    clean_path: str,
    rules: ValidationRules = DEFAULT_RULES,
    id_column: str | None = None,
    file_format: str = "json",
    infer_schema: bool = False,
) -> CleaningReport:
    """Overwrite the clean zone with the valid trades from the raw zone, in one scan with no shuffle.

    The five trade fields are read as strings. With `infer_schema`, a second scan reports the
    fields and types actually present in the raw files.
    """
    storage.validate_no_path_overlap(spark, clean_path, raw_path)
    lines_df = zones.read_raw_lines(spark, raw_path)
    raw_schema = zones.RAW_SCHEMA
    if infer_schema:
        fields = sorted(fetch(raw_files.infer_fields(lines_df), "raw fields"))
        raw_schema = ", ".join(
            f"{field.field_name} {field.inferred_type}" for field in fields
        )
    observation = Observation()
    raw_df = decode_lines(lines_df, id_column).drop("line_text")
    raw_df = raw_df.observe(
        observation,
        *alias_columns(raw_lines="count(*)", corrupt_lines="count_if(NOT is_object)"),
    )
    clean_rows = zones.overwrite_clean_zone(
        clean(raw_df, rules), clean_path, id_column, file_format
    )
    report = CleaningReport(raw_schema, clean_rows=clean_rows, **observation.get)
    log.info("Cleaned %s into %s: %s", raw_path, clean_path, report)
    return report


def quarantine(rejected_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine directory with `rejected_df`, and return the written rows."""
    overwrite_writer(rejected_df, path).parquet(path)
    return rejected_df.sparkSession.read.schema(rejected_df.schema).parquet(path)


def compact(files_df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with every line of `files_df` and its lineage, partitioned by landing date.

    Rebalancing writes one file for a small partition and splits large ones. The output row count
    is validated against the input before the compacted data is returned.
    """
    observation = Observation()
    lines_df = raw_files.split_lines(files_df).selectExpr(
        "object_key",
        "line_number",
        f"{utc_date('modified_at')} AS landed_date",
        "line_text",
    )
    rebalanced_df = lines_df.observe(
        observation, *alias_columns(lines="count(*)")
    ).hint("rebalance", "landed_date")
    overwrite_writer(rebalanced_df, path).partitionBy("landed_date").parquet(path)
    compacted_df = (
        files_df.sparkSession.read.schema(lines_df.schema)
        .parquet(path)
        .select(*lines_df.columns)
    )
    output_count = compacted_df.count()
    # Observed metrics double-count retried tasks and are missing for empty stages, so recount then.
    input_count = (
        output_count
        if output_count > 0 and output_count == observation.get["lines"]
        else lines_df.count()
    )
    if output_count != input_count:
        raise RuntimeError(
            f"{path} holds {output_count} lines, but the raw files hold {input_count}."
        )
    log.info("Compacted %d lines into %s", output_count, path)
    return compacted_df


def replay(
    raw_stream: DataFrame,
    products_df: DataFrame,
    replays_path: str,
    previous_rules: ValidationRules = DEFAULT_RULES,
) -> DataFrame:
    """Reprocess the full history against the product list into a new clean zone, and return it.

    Each replay gets its own directory and checkpoint under `replays_path`, so it starts from the
    first row regardless of earlier runs.
    """
    replay_dir = f"{replays_path}/{storage.generate_unique_name('replay')}"
    trades_df = clean_by_listing(raw_stream, products_df, previous_rules)
    run(file_sink(trades_df, f"{replay_dir}/clean", f"{replay_dir}/_progress"))
    log.info("Replayed the raw zone into %s/clean", replay_dir)
    return raw_stream.sparkSession.read.schema(trades_df.schema).parquet(
        f"{replay_dir}/clean"
    )
