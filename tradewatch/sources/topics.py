"""The trade topic, backed by Kafka or by a directory that emulates it.

Readers return records with `partition_id`, `record_offset`, `appended_at` and `payload`. Writers
take messages with `source_id`, `payload` and `dead_letter`. Dead letters are written by the same
query as the other messages but are read separately.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tradewatch import defaults
from tradewatch.bounded import fetch
from tradewatch.functions.literals import text
from tradewatch.operators import offsets
from tradewatch.operators.columns import aggregate, alias_columns
from tradewatch.operators.numbering import with_global_row_number
from tradewatch.sources import limits, storage, tables
from tradewatch.workspace import materialize, reclaiming

BROKERS_CONFIG_KEY = "spark.tradewatch.brokers"
OFFSETS_PER_DELIVERY = 2**32

_RECORD_SCHEMA_ARGS = ("topic_records", "source_id bigint", "dead_letter boolean")
_KAFKA_LATEST = -1


def _drop_dead_letters(records: DataFrame) -> DataFrame:
    return records.filter("dead_letter IS NOT TRUE").drop("dead_letter")


@dataclass(frozen=True)
class DeliveryReceipt:
    """Commit metadata for a `FolderTopic` delivery: its sender and the topic's running totals."""

    sender: str | None = None
    messages: int = 0
    dead_letters: int = 0


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Concurrent publishers are not supported.

    Each published batch (a delivery) is written atomically to a numbered subdirectory, with one
    file per offset range. Offsets increase across deliveries, regardless of message ids.
    """

    path: str
    partitions: int = 8
    files_per_batch: int | None = None

    def _all_records(self, spark: SparkSession) -> DataFrame:
        return tables.read_with_schema(spark, self.path, *_RECORD_SCHEMA_ARGS)

    def read_with_sources(self, spark: SparkSession) -> DataFrame:
        """Read the records published so far, including each message's `source_id`."""
        return _drop_dead_letters(self._all_records(spark))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the records published so far."""
        return self.read_with_sources(spark).drop("source_id")

    def read_dead_letters(self, spark: SparkSession) -> DataFrame:
        """Read the dead-letter records for input that could not be published."""
        return (
            self._all_records(spark)
            .filter("dead_letter")
            .drop("source_id", "dead_letter")
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the records from the earliest offset."""
        records = tables.stream_with_schema(
            spark, self.path, *_RECORD_SCHEMA_ARGS, files_per_batch=self.files_per_batch
        )
        return _drop_dead_letters(records).drop("source_id")

    def join(
        self,
        spark: SparkSession,
        checkpoint: str,
        committed: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Stream as a consumer group from each partition's `committed` offset, or else its latest.

        The initial offsets are saved with the `checkpoint`, so a restart skips no records.
        """

        def get_start_offsets() -> dict[int, int]:
            records = self._all_records(spark)
            end_offsets = aggregate(
                records, ["partition_id"], end="max(record_offset) + 1"
            )
            return dict(fetch(end_offsets, "topic partitions")) | dict(committed or {})

        self._create(spark)
        start_offsets = storage.get_or_create_json(
            spark, f"{checkpoint}/start_offsets.json", get_start_offsets
        )
        return self.stream(spark).filter(
            f"({offsets.is_unread(start_offsets)}) IS NOT FALSE"
        )

    def _create(self, spark: SparkSession) -> None:
        if not storage.exists(spark, self.path):
            storage.create_directory(spark, self.path)

    def _delivery(self, delivery_id: int) -> str:
        return f"{self.path}/delivery-{delivery_id:012}"

    def receipt(
        self, spark: SparkSession, delivery_id: int | None = None
    ) -> DeliveryReceipt:
        """Read the receipt of a delivery (the latest by default) without scanning any records."""
        delivery_id = (
            storage.find_next_sequence_number(spark, self._delivery) - 1
            if delivery_id is None
            else delivery_id
        )
        if delivery_id < 0:
            return DeliveryReceipt()
        return DeliveryReceipt(
            **json.loads(
                storage.read_text(spark, f"{self._delivery(delivery_id)}/_receipt")
            )
        )

    def publish(self, messages: DataFrame, sender: str | None = None) -> None:
        """Publish a batch of messages, ordered by `source_id` within each partition."""
        spark = messages.sparkSession
        observation = Observation()
        if storage.is_stream_output(spark, self.path):
            raise ValueError(
                f"A file sink wrote {self.path}; readers would not see this batch."
            )
        delivery_id = storage.find_next_sequence_number(spark, self._delivery)
        prev_receipt = self.receipt(spark, delivery_id - 1)
        base_offset = (
            delivery_id * OFFSETS_PER_DELIVERY
            + prev_receipt.messages
            + prev_receipt.dead_letters
        )
        partition_expr = f"pmod(xxhash64(source_id), {self.partitions})"

        def write_delivery(output_dir: str) -> None:
            with reclaiming(spark):
                # Materialize first, or range partitioning would compute and count messages twice.
                keyed_df = materialize(
                    messages.selectExpr("*", f"{partition_expr} AS partition_id")
                )
                numbered_df = with_global_row_number(
                    keyed_df, "_place", "partition_id", "source_id", keep=None
                )
                records = numbered_df.selectExpr(
                    "* EXCEPT (_place)",
                    f"{base_offset}L + _place - 1 AS record_offset",
                    "current_timestamp() AS appended_at",
                )
                metrics = alias_columns(all="count(*)", dead="count_if(dead_letter)")
                records.observe(observation, *metrics).write.parquet(output_dir)
            storage.set_mtimes_in_task_order(spark, output_dir)
            dead_letter_count = observation.get["dead"]
            message_count = observation.get["all"] - observation.get["dead"]
            new_receipt = DeliveryReceipt(
                sender,
                prev_receipt.messages + message_count,
                prev_receipt.dead_letters + dead_letter_count,
            )
            storage.publish_text(
                spark, f"{output_dir}/_receipt", json.dumps(asdict(new_receipt))
            )

        storage.write_directory_atomically(
            spark, self._delivery(delivery_id), write_delivery
        )

    def sink(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages exactly once."""

        def publish_once(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            next_delivery_id = storage.find_next_sequence_number(spark, self._delivery)
            sender, first_delivery_id = storage.get_or_create_json(
                spark,
                f"{checkpoint}/deliveries/{batch_id}.json",
                lambda: (storage.generate_unique_name("batch"), next_delivery_id),
            )
            if all(
                self.receipt(spark, i).sender != sender
                for i in range(first_delivery_id, next_delivery_id)
            ):
                self.publish(batch_df, sender)

        self._create(messages.sparkSession)
        writer = messages.writeStream.foreachBatch(publish_once)
        return writer.option("checkpointLocation", checkpoint)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, accessed through Spark's `spark-sql-kafka-0-10` connector.

    Messages are unkeyed and delivered at least once; `source_id` goes in a header, and dead letters
    go to `<name>.dead-letters`. `partitions` is needed only to start from committed offsets.
    `options` are passed to the connector unchanged, for example for authentication.
    """

    brokers: str
    name: str = defaults.TOPIC
    group: str = defaults.CONSUMER_GROUP
    retries: int = defaults.PUBLISH_RETRIES
    partitions: int | None = None
    records_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def dead_letter_name(self) -> str:
        return f"{self.name}.dead-letters"

    def reader_options(self) -> dict[str, str]:
        """Return the connector options for reading from the earliest offset."""
        options = {"subscribe": self.name, "startingOffsets": "earliest"}
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return {"kafka.bootstrap.servers": self.brokers, **options, **self.options}

    def group_options(
        self, committed: Mapping[int, int] | None = None
    ) -> dict[str, str]:
        """Return the connector options for reading as the consumer group."""
        start_offsets = "latest"
        if committed:
            if self.partitions is None:
                raise ValueError(
                    "Give the topic's number of partitions to start from commits."
                )
            partition_offsets = {
                p: committed.get(p, _KAFKA_LATEST) for p in range(self.partitions)
            }
            start_offsets = json.dumps({self.name: partition_offsets})
        return self.reader_options() | {
            "kafka.group.id": self.group,
            "startingOffsets": start_offsets,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the connector options for publishing."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.retries": str(self.retries),
        }
        return options | dict(self.options)

    @staticmethod
    def from_connector(kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka source rows to the topic record schema."""
        return kafka_df.selectExpr(
            "bigint(`partition`) AS partition_id",
            "`offset` AS record_offset",
            "`timestamp` AS appended_at",
            "value AS payload",
        )

    def to_connector(self, messages: DataFrame) -> DataFrame:
        """Convert messages to the Kafka sink schema."""
        return messages.selectExpr(
            f"IF(dead_letter, {text(self.dead_letter_name)}, {text(self.name)}) AS topic",
            "payload AS value",
            "array(struct('source_id' AS key, binary(string(source_id)) AS value)) AS headers",
        )

    def _load(self, reader, options: Mapping[str, str]) -> DataFrame:
        return self.from_connector(reader.format("kafka").options(**options).load())

    def _stream(self, spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        rate_limit = {"maxOffsetsPerTrigger": str(limits.record_limit(spark))}
        return self._load(spark.readStream, {**rate_limit, **options})

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records that the brokers still retain."""
        return self._load(spark.read, self.reader_options())

    def read_dead_letters(self, spark: SparkSession) -> DataFrame:
        """Read the dead-letter records for input that could not be published."""
        return self._load(
            spark.read, self.reader_options() | {"subscribe": self.dead_letter_name}
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the records from the earliest offset."""
        return self._stream(spark, self.reader_options())

    def join(
        self,
        spark: SparkSession,
        checkpoint: str,
        committed: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Stream as the consumer group. The connector checkpoints its own starting offsets."""
        return self._stream(spark, self.group_options(committed))

    def sink(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages."""
        writer = self.to_connector(messages).writeStream.format("kafka")
        return writer.options(**self.writer_options(), checkpointLocation=checkpoint)

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages."""
        self.to_connector(messages).write.format("kafka").options(
            **self.writer_options()
        ).save()


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Open the topic at `kafka://host:port[,host:port][/name][?partitions=n]` or in a directory."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    endpoint, _, num_partitions = address.removeprefix("kafka://").partition(
        "?partitions="
    )
    brokers, _, name = endpoint.partition("/")
    return KafkaTopic(
        brokers,
        name or defaults.TOPIC,
        partitions=int(num_partitions) if num_partitions else None,
    )
