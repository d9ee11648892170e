"""Input tables. Each is a `<name>.parquet` file or directory of files in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tradewatch.sources import limits, storage

SCHEMAS = {
    "ticker_frames": "frame_id bigint, connection_id bigint, received_at timestamp, payload string",
    "topic_records": (
        "partition_id bigint, record_offset bigint, appended_at timestamp, payload binary"
    ),
    "offset_commits": (
        "commit_id bigint, group_name string, partition_id bigint, next_offset bigint,"
        " committed_at timestamp"
    ),
    "raw_objects": "object_key string, modified_at timestamp, body string",
    "raw_trades": (
        "line_id bigint, landed_at timestamp, symbol string, price string, volume string,"
        " side string, timestamp_text string"
    ),
    "stage_files": "file_path string, modified_at timestamp, file_bytes binary",
    "index_quotes": "quote_id bigint, symbol string, quoted_at timestamp, bid double, ask double",
    "products": (
        "symbol string, display_name string, sector string, listing_status string, min_size double"
    ),
    "market_notices": (
        "notice_id bigint, symbol string, notice_kind string, starts_at timestamp,"
        " ends_at timestamp, headline string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _get_partition_discovery_options(spark: SparkSession, path: str) -> dict[str, bool]:
    """Return reader options that discover `key=value` partitions if present, or else recurse."""
    return {"recursiveFileLookup": not storage.count_glob_matches(spark, f"{path}/*=*")}


def read_with_schema(
    spark: SparkSession, path: str, name: str, *extra_fields: str
) -> DataFrame:
    """Read Parquet at or under `path` with the schema of the table `name` plus `extra_fields`."""
    reader = spark.read.options(**_get_partition_discovery_options(spark, path))
    return reader.schema(", ".join((SCHEMAS[name], *extra_fields))).parquet(path)


def stream_with_schema(
    spark: SparkSession,
    path: str,
    name: str,
    *extra_fields: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet like `read_with_schema`, in bounded micro-batches; see `limits.file_stream`."""
    reader = limits.file_stream(spark, files_per_batch).options(
        **_get_partition_discovery_options(spark, path)
    )
    if storage.is_file(spark, path):
        # The streaming file source rejects a single file path, but accepts a glob that matches it.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.schema(", ".join((SCHEMAS[name], *extra_fields))).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from `data_dir`."""
    return read_with_schema(spark, table_path(data_dir, name), name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table `name` from `data_dir`."""
    return stream_with_schema(spark, table_path(data_dir, name), name)


def to_trade_messages(raw_trades: DataFrame) -> DataFrame:
    """Rename the columns of `raw_trades` to match the trade message fields."""
    return raw_trades.withColumnRenamed("timestamp_text", "timestamp")
