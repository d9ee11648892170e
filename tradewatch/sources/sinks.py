"""Writers that protect unrelated data and avoid lost or duplicate rows across restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tradewatch.sources import storage
from tradewatch.workspace import reclaiming

# Glob for the output of a batch write: data files, markers, checksums and partition directories.
_BATCH_OUTPUT = "{part-*,_*,.*.crc,.spark-staging-*,[^_.]*=*}"


def _is_unmodified_output(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a `_SUCCESS` marker and has not been modified since."""
    marker = f"{path}/_SUCCESS"
    return storage.exists(spark, marker) and (
        0 < storage.modified_at(spark, path) <= storage.modified_at(spark, marker)
    )


def _contains_only(spark: SparkSession, path: str, allowed_glob: str) -> bool:
    entry_count = storage.count_glob_matches(spark, f"{path}/*")
    return storage.count_glob_matches(spark, f"{path}/{allowed_glob}") == entry_count


def require_replaceable(
    spark: SparkSession, path: str, allowed_glob: str = _BATCH_OUTPUT
) -> None:
    """Raise unless `path` does not exist or contains only entries matching `allowed_glob`.

    Streaming output is append-only and always rejected. The directory listing is skipped if the
    `_SUCCESS` marker shows that the output is unmodified.
    """
    is_replaceable = not storage.exists(spark, path) or (
        not storage.is_file(spark, path)
        and not storage.is_stream_output(spark, path)
        and not storage.exists(spark, batch_folder(path, 0))
        and (
            _is_unmodified_output(spark, path)
            or _contains_only(spark, path, allowed_glob)
        )
    )
    if not is_replaceable:
        raise ValueError(
            f"{path} holds something other than an earlier result; not replacing it."
        )


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that `path` holds only earlier output."""
    require_replaceable(df.sparkSession, path)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def file_sink(
    df: DataFrame, path: str, checkpoint: str, file_format: str = "parquet"
) -> DataStreamWriter:
    """Return an append-only streaming file writer for `path`.

    Spark silently skips batch ids already committed to the output directory. Reusing a directory
    with a new checkpoint would therefore lose rows, and raises an error.
    """
    spark = df.sparkSession
    has_commits = (
        storage.count_glob_matches(spark, f"{path}/{storage.STREAM_LOG}/[0-9]*") > 0
    )
    if has_commits and not storage.exists(spark, f"{checkpoint}/offsets"):
        raise ValueError(
            f"{path} was written under another checkpoint than {checkpoint}."
        )
    return df.writeStream.format(file_format).options(
        path=path, checkpointLocation=checkpoint
    )


def batch_sink(
    df: DataFrame, folder: str, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls `write_batch` at least once with each micro-batch and its id.

    The checkpoint is stored inside `folder` to keep batch ids and outputs in sync.
    Intermediate results are cleaned up after each batch.
    """

    def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with reclaiming(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    return df.writeStream.foreachBatch(write_with_cleanup).option(
        "checkpointLocation", f"{folder}/_progress"
    )


def batch_folder(path: str, batch_id: int) -> str:
    """Return a micro-batch's partition directory under `path`. A retried batch overwrites it."""
    return f"{path}/micro_batch={batch_id}"


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all batch directories under `path`, including the `micro_batch` partition column."""
    data_schema = (
        schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    )
    read_schema = StructType(list(data_schema)).add("micro_batch", "long")
    if not storage.exists(spark, path):
        return spark.createDataFrame([], read_schema)
    return spark.read.schema(read_schema).parquet(path)
