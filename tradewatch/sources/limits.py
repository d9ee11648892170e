"""Micro-batch size limits for streaming sources. A stream still processes its entire backlog.

A limit passed to a source takes precedence, then the session config, then the default.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from tradewatch import defaults

FILES_PER_BATCH_KEY = "spark.tradewatch.filesPerBatch"
RECORDS_PER_BATCH_KEY = "spark.tradewatch.recordsPerBatch"


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a reader that caps micro-batches by file count, or by `defaults.BYTES_PER_BATCH`."""
    if max_files := files_per_batch or spark.conf.get(FILES_PER_BATCH_KEY, None):
        return spark.readStream.option("maxFilesPerTrigger", max_files)
    return spark.readStream.option("maxBytesPerTrigger", defaults.BYTES_PER_BATCH)


def record_limit(spark: SparkSession, records_per_batch: int | None = None) -> int:
    """Return the maximum records per micro-batch, for sources that support a record limit."""
    session_limit = spark.conf.get(RECORDS_PER_BATCH_KEY, None)
    return int(records_per_batch or session_limit or defaults.RECORDS_PER_BATCH)
