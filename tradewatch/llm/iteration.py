"""Helpers for iterative jobs: caching loop-invariant tables and checkpointing loop state."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession

from tradewatch.operators.columns import alias_columns
from tradewatch.sources.storage import temporary_folder
from tradewatch.workspace import cached, get_run_dir

AdvanceFn = Callable[..., tuple[DataFrame, dict]]


@contextmanager
def pinned(rows: DataFrame, most_partitions: int, *keys: str) -> Iterator[DataFrame]:
    """Partition, sort and cache `rows` so joins on `keys` in the block shuffle only the other side.

    Partitions lost to an executor failure are recomputed from the lineage of `rows`.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = rows.repartition(
        min(shuffle_partitions, most_partitions), *keys
    ).sortWithinPartitions(*keys)
    with cached(partitioned) as cached_df:
        # With AQE, the planner sees a cache's partitioning only after the cache is materialized.
        cached_df.count()
        yield cached_df


@contextmanager
def generations(spark: SparkSession) -> Iterator[AdvanceFn]:
    """Yield a function that checkpoints loop state to shared storage and collects its metrics.

    Each checkpoint is deleted once the next is written, so at most two exist at a time. The last is
    deleted on exit, so any result needed afterwards must be materialized inside the block.
    """
    with ExitStack() as cleanup_stack:

        def checkpoint(rows: DataFrame, /, **metrics: str) -> tuple[DataFrame, dict]:
            observation = Observation()
            with cleanup_stack.pop_all():
                path = f"{cleanup_stack.enter_context(temporary_folder(spark, get_run_dir(spark)))}/state"
                rows.observe(observation, *alias_columns(**metrics)).write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path), observation.get

        yield checkpoint
