"""Replay a stored table as an ordered stream with a bounded number of rows per micro-batch.

Spark's file source can only limit a micro-batch to whole files, which it reads in modification time
order. A captured table may store its rows in any order and in files of any size.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tradewatch.operators.numbering import with_global_row_number
from tradewatch.sources import limits, storage
from tradewatch.streaming.runner import run


class Inbox:
    """A streaming source directory that receives a table one slice at a time."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        storage.create_directory(spark, folder)

    def stream(self) -> DataFrame:
        """Read the delivered rows as a stream. With `feed`, each slice is one micro-batch."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def read(self) -> DataFrame:
        """Read the rows delivered so far as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(
            self.folder, recursiveFileLookup=True
        )

    def _delivery(self, sequence_number: int) -> str:
        return f"{self.folder}/delivery-{sequence_number:012}"

    def resume(self, writer: DataStreamWriter) -> None:
        """Run `writer` to finish processing any slice delivered by an interrupted run."""
        if storage.exists(self.spark, self._delivery(0)):
            run(writer)

    def feed(
        self,
        writer: DataStreamWriter,
        rows: DataFrame,
        order: Sequence[str],
        rows_per_batch: int | None = None,
    ) -> None:
        """Split `rows` into slices sorted by `order`, and run `writer` after delivering each one."""
        batch_size = limits.record_limit(self.spark, rows_per_batch)
        staging_dir = f"{self.folder}/{storage.generate_unique_name('_waiting')}"
        sliced = with_global_row_number(rows, "_place", *order).selectExpr(
            "* EXCEPT (_place)", f"(_place - 1) div {batch_size} AS slice"
        )
        sliced.write.partitionBy("slice").parquet(staging_dir)
        first_sequence_number = storage.find_next_sequence_number(
            self.spark, self._delivery
        )
        for index in itertools.count():
            if not storage.exists(self.spark, f"{staging_dir}/slice={index}"):
                return
            storage.move(
                self.spark,
                f"{staging_dir}/slice={index}",
                self._delivery(first_sequence_number + index),
            )
            run(writer)
