"""Readers and writers for the raw and clean zones, stored as newline-delimited JSON."""

from pyspark.sql import DataFrame, Observation, SparkSession

from tradewatch.functions.literals import identifier
from tradewatch.functions.messages import TRADE_FIELDS
from tradewatch.functions.values import is_non_blank
from tradewatch.operators.columns import alias_columns
from tradewatch.operators.decoding import decode_lines, cast_numeric_fields
from tradewatch.operators.validation import CLEAN_FIELDS
from tradewatch.sources import limits, stage
from tradewatch.sources.sinks import overwrite_writer

RAW_SCHEMA = "symbol string, price string, volume string, side string, timestamp string"
CLEAN_SCHEMA = "symbol string, price double, volume double, side string, timestamp string, ts timestamp"

# By default, Spark writes timestamps in the session time zone and truncates them to milliseconds.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def read_raw_lines(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read all non-blank lines as `line_text`. Large files are split across tasks."""
    lines = spark.read.text(raw_path, lineSep="\n", recursiveFileLookup=True)
    return lines.selectExpr("value AS line_text").filter(is_non_blank("line_text"))


def read_raw_zone(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read the five trade fields from each line that is a JSON object, typed but not validated."""
    json_objects = decode_lines(read_raw_lines(spark, raw_path)).filter("is_object")
    return cast_numeric_fields(json_objects).select(*TRADE_FIELDS)


def stream_raw_lines(
    spark: SparkSession, raw_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of each new file as `object_key` and `line_text`."""
    reader = limits.file_stream(spark, files_per_batch)
    lines = reader.text(raw_path, lineSep="\n", recursiveFileLookup=True)
    object_key = stage.relative_path_from_uri(spark, raw_path)
    return lines.selectExpr(f"{object_key} AS object_key", "value AS line_text")


def read_raw_files(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read one row per file, including empty files, with the `raw_objects` table schema.

    Each file must fit in a task's memory. `read_raw_lines` has no such limit.
    """
    non_empty_files = spark.read.text(
        raw_path, wholetext=True, recursiveFileLookup=True
    ).selectExpr(
        f"{stage.relative_path_from_uri(spark, raw_path)} AS object_key",
        "_metadata.file_modification_time AS modified_at",
        "value AS body",
    )
    empty_files = stage.list_data_files(spark, raw_path).filter("size_bytes = 0")
    return non_empty_files.union(
        empty_files.selectExpr("file_path", "modified_at", "''")
    )


def overwrite_clean_zone(
    trades: DataFrame,
    clean_path: str,
    id_column: str | None = None,
    file_format: str = "json",
) -> int:
    """Overwrite the clean zone with `trades` and return the row count observed during the write."""
    observation = Observation()
    columns = CLEAN_FIELDS if id_column is None else (*CLEAN_FIELDS, id_column)
    output_df = trades.selectExpr(*map(identifier, columns)).observe(
        observation, *alias_columns(rows="count(*)")
    )
    overwrite_writer(output_df, clean_path).format(file_format).options(
        **_JSON_TIMESTAMP_OPTIONS
    ).save(clean_path)
    return observation.get["rows"]


def read_clean_zone(
    spark: SparkSession,
    clean_path: str,
    id_column: str | None = None,
    file_format: str = "json",
) -> DataFrame:
    """Read the clean trades with an explicit schema to avoid a schema inference scan."""
    id_field = "" if id_column is None else f"{identifier(id_column)} bigint, "
    return (
        spark.read.schema(id_field + CLEAN_SCHEMA).format(file_format).load(clean_path)
    )
