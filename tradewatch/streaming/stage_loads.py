"""Incrementally load each staged file only once, recording its outcome in a load history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tradewatch.bounded import broadcast_if_small
from tradewatch.sources import stage
from tradewatch.sources.sinks import batch_folder, batch_sink, read_batches
from tradewatch.workspace import cached

_HISTORY_SCHEMA = (
    "file_path string, load_status string, rows_loaded bigint, rows_skipped bigint"
)


def _load(files: DataFrame, batch_id: int, target: StructType, folder: str) -> None:
    if batch_id > 0:
        history = read_batches(files.sparkSession, f"{folder}/history", _HISTORY_SCHEMA)
        # To avoid shuffling file contents, join only the paths against the ever-growing history,
        # then anti-join the files against the small set of duplicates.
        duplicate_paths = files.select("file_path").join(
            history.filter(f"micro_batch < {batch_id}"), "file_path", "left_semi"
        )
        files = files.join(
            broadcast_if_small(duplicate_paths), "file_path", "left_anti"
        )
    with cached(stage.decode(files, target)) as decoded:
        for subdir, df in (
            ("table", stage.rows(decoded)),
            ("history", stage.get_load_outcomes(decoded)),
        ):
            df.write.mode("overwrite").parquet(
                batch_folder(f"{folder}/{subdir}", batch_id)
            )


def load_new_files(
    files: DataFrame, target: StructType, folder: str
) -> DataStreamWriter:
    """Append each file's rows to a table in `folder`, skipping paths already in the load history."""
    return batch_sink(files, folder, partial(_load, target=target, folder=folder))


def read_loaded(spark: SparkSession, target: StructType, folder: str) -> DataFrame:
    """Read the rows loaded so far."""
    return read_batches(spark, f"{folder}/table", target).drop("micro_batch")


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per processed file, with its status and its loaded and skipped row counts."""
    return read_batches(spark, f"{folder}/history", _HISTORY_SCHEMA).drop("micro_batch")
