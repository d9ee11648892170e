"""Streaming source for captures of the exchange's ticker feed."""

from pyspark.sql import DataFrame, SparkSession

from tradewatch.operators.raw_files import split_lines
from tradewatch.sources import limits, tables


def stream_frames(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream frames from `path`, stored as `ticker_frames` Parquet or as `text`, one per line.

    Text files have no IDs, so `frame_id` is a hash of the file path and line number, and
    `connection_id` is a hash of the file path.
    """
    if file_format == "parquet":
        return tables.stream_with_schema(
            spark, path, "ticker_frames", files_per_batch=files_per_batch
        )
    reader = limits.file_stream(spark, files_per_batch)
    files = reader.text(path, wholetext=True, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path",
        "_metadata.file_modification_time AS received_at",
        "value AS body",
    )
    return split_lines(files).selectExpr(
        "xxhash64(file_path, line_number) AS frame_id",
        "xxhash64(file_path) AS connection_id",
        "received_at",
        "line_text AS payload",
    )
