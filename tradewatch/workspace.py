"""Store intermediate results in a shared directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tradewatch.sources.storage import temporary_folder, generate_unique_name

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured shared directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradewatch-"))
    return sc.getCheckpointDir()


def get_run_dir(spark: SparkSession) -> str:
    """Return this application's working directory. Its owner is responsible for cleaning it up."""
    return f"{get_shared_dir(spark).rstrip('/')}/tradewatch/{spark.sparkContext.applicationId}"


def generate_run_subdir_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path inside the run directory."""
    return f"{get_run_dir(spark)}/{generate_unique_name(prefix)}"


@contextmanager
def reclaiming(spark: SparkSession) -> Iterator[None]:
    """Delete this context's `materialize` output on exit. Write all results before exiting."""
    with temporary_folder(spark, get_run_dir(spark)) as scratch_dir:
        token = _scratch.set(scratch_dir)
        try:
            yield
        finally:
            _scratch.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, so downstream steps avoid recomputing them."""
    path = f"{_scratch.get() or get_run_dir(rows.sparkSession)}/{generate_unique_name('intermediate')}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory, preserving partitioning and ordering."""
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
