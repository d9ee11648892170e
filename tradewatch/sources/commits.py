"""Committed consumer group offsets, stored with the schema of the table `offset_commits`."""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradewatch import defaults
from tradewatch.functions.literals import text
from tradewatch.operators.columns import aggregate
from tradewatch.sources import storage, tables
from tradewatch.sources.sinks import batch_folder, read_batches

# Number of commit IDs reserved per micro-batch. A batch uses one for each partition it reads.
IDS_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class CommitLog:
    """A directory to which one consumer appends each micro-batch's offset commits exactly once."""

    path: str
    group: str = defaults.CONSUMER_GROUP

    def first_id(
        self, spark: SparkSession, previous_commits: DataFrame | None = None
    ) -> int:
        """Return the base commit ID, which is persisted on the first call.

        It is the greater of the current time in nanoseconds and any ID in `previous_commits`.
        """

        def compute_base_id() -> int:
            max_id = (
                None
                if previous_commits is None
                else previous_commits.selectExpr("max(commit_id)").first()[0]
            )
            return max(time.time_ns(), max_id or 0)

        return storage.get_or_create_json(
            spark, f"{self.path}/_first_id", compute_base_id
        )

    def commit(self, records: DataFrame, batch_id: int) -> None:
        """Commit the next offset to read for each partition in `records`."""
        spark = records.sparkSession
        batch_base_id = self.first_id(spark) + batch_id * IDS_PER_BATCH
        next_offsets = aggregate(
            records, ["partition_id"], next_offset="max(record_offset) + 1"
        )
        commits = next_offsets.coalesce(1).selectExpr(
            f"{batch_base_id + 1}L + monotonically_increasing_id() AS commit_id",
            f"{text(self.group)} AS group_name",
            "*",
            "current_timestamp() AS committed_at",
        )
        storage.write_directory_atomically(
            spark, batch_folder(self.path, batch_id), commits.write.parquet
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all commits, each with the `micro_batch` that wrote it."""
        return read_batches(spark, self.path, tables.SCHEMAS["offset_commits"])
