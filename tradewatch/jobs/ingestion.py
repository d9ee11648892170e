"""Jobs that ingest trades from the feed and topic into the raw zone, and republish them."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession

from tradewatch import defaults
from tradewatch.functions.literals import identifier
from tradewatch.functions.messages import TRADE_FIELDS, encode_message
from tradewatch.functions.values import decode_utf8
from tradewatch.operators import offsets
from tradewatch.operators.columns import alias_columns
from tradewatch.operators.frames import Subscription
from tradewatch.operators.reconciliation import find_missing_trades
from tradewatch.operators.validation import (
    DEFAULT_RULES,
    ValidationRules,
    clean,
    clean_records,
)
from tradewatch.sources import storage, tables
from tradewatch.sources.commits import CommitLog
from tradewatch.sources.sinks import batch_folder, batch_sink, read_batches
from tradewatch.sources.topics import KafkaTopic, Topic
from tradewatch.streaming import ingest, run
from tradewatch.streaming.inbox import Inbox
from tradewatch.workspace import materialize

# Large enough to keep the overhead of listing and opening files low.
LINES_PER_LARGE_FILE = 1_000_000

_DELIVERED_SCHEMA = (
    "partition_id bigint, record_offset bigint, appended_at timestamp, message string"
)
_ORIGIN_SCHEMA = "partition_id bigint, record_offset bigint"

log = logging.getLogger(__name__)


def land_topic(
    spark: SparkSession,
    topic: Topic,
    raw_path: str,
    checkpoint_path: str,
    lines_per_file: int = defaults.BATCH_SIZE,
    from_latest: bool = False,
    trigger_interval: str | None = None,
    group: str = defaults.CONSUMER_GROUP,
) -> None:
    """Ingest the topic into the raw zone, quarantine unreadable payloads, and commit offsets.

    The first run starts at the earliest offset, or the latest if `from_latest` is set. Later runs
    resume from `checkpoint_path`. Offsets for `group` are committed to `<checkpoint_path>/commits`.
    """
    records = topic.join(spark, checkpoint_path) if from_latest else topic.stream(spark)
    run(
        ingest.ingest_to_raw_zone(
            records, raw_path, checkpoint_path, lines_per_file, group
        ),
        every=trigger_interval,
    )


def backlog(
    records: DataFrame, commits: DataFrame, group: str = defaults.CONSUMER_GROUP
) -> DataFrame:
    """Return the records `group` has not consumed. Partitions with no commit count as caught up."""
    return records.filter(offsets.is_unread(offsets.get_group_offsets(commits, group)))


def catch_up(
    topic: Topic,
    commits: DataFrame,
    raw_path: str,
    checkpoint_path: str,
    records_per_batch: int | None = None,
    group: str = defaults.CONSUMER_GROUP,
    lines_per_file: int = LINES_PER_LARGE_FILE,
) -> None:
    """Ingest the backlog of `group` after `commits`, in batches of at most `records_per_batch`.

    Once a batch is written, its offsets are committed to `<checkpoint_path>/commits` with ids
    greater than those in `commits`. Later runs resume from there. Kafka enforces the batch limit
    itself; a folder topic's backlog is sorted by offset first, as its files vary in size and order.
    """
    spark = commits.sparkSession
    commit_log = ingest.get_ingest_commit_log(checkpoint_path, group)
    commit_log.first_id(spark, commits)
    if isinstance(topic, KafkaTopic):
        consumer = replace(topic, group=group, records_per_batch=records_per_batch)
        records = consumer.join(
            spark, checkpoint_path, offsets.get_group_offsets(commits, group)
        )
        run(
            ingest.ingest_to_raw_zone(
                records, raw_path, checkpoint_path, lines_per_file, group
            )
        )
        return
    records = topic.read(spark)
    inbox = Inbox(spark, f"{checkpoint_path}/inbox", records.schema)
    raw_writer = ingest.ingest_to_raw_zone(
        inbox.stream(), raw_path, checkpoint_path, lines_per_file, group
    )
    inbox.resume(raw_writer)
    all_commits = commits.unionByName(commit_log.read(spark), allowMissingColumns=True)
    unread_records = backlog(records, all_commits, group)
    inbox.feed(raw_writer, unread_records, offsets.ARRIVAL_ORDER, records_per_batch)


def publish_and_land(
    frames: DataFrame,
    topic: Topic,
    raw_path: str,
    checkpoint_path: str,
    products: Subscription = defaults.SYMBOLS,
    lines_per_file: int = LINES_PER_LARGE_FILE,
    trigger_interval: str | None = None,
) -> None:
    """Publish the feed's trades and ingest them with a consumer group starting at the latest offset.

    Starting offsets are resolved before anything is published, so the group skips all existing
    records and ingests every new one.
    """
    records = topic.join(frames.sparkSession, checkpoint_path)
    raw_writer = ingest.ingest_to_raw_zone(
        records, raw_path, checkpoint_path, lines_per_file
    )
    run(raw_writer)
    topic_writer = ingest.normalize_feed(
        frames, topic, f"{checkpoint_path}/publish", products
    )
    run(topic_writer, raw_writer, every=trigger_interval)


def resume_consumer(
    spark: SparkSession,
    topic: Topic,
    commits: DataFrame,
    folder: str,
    group: str = defaults.CONSUMER_GROUP,
) -> None:
    """Write the records that `group` has not consumed to `folder`, then commit their offsets.

    Offsets are committed to `<folder>/commits`. They are derived from the written rows, so they
    can never get ahead of the output.
    """
    commit_log = CommitLog(f"{folder}/commits", group)
    commit_log.first_id(spark, commits)

    def write_and_commit(batch: DataFrame, batch_id: int) -> None:
        path = batch_folder(f"{folder}/delivered", batch_id)
        storage.write_directory_atomically(spark, path, batch.write.parquet)
        commit_log.commit(spark.read.schema(_DELIVERED_SCHEMA).parquet(path), batch_id)

    records = topic.join(
        spark, f"{folder}/_progress", offsets.get_group_offsets(commits, group)
    )
    messages = records.selectExpr(
        "* EXCEPT (payload)", f"{decode_utf8('payload')} AS message"
    )
    run(batch_sink(messages, folder, write_and_commit))


def read_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by `resume_consumer`, with payloads decoded as text."""
    return read_batches(spark, f"{folder}/delivered", _DELIVERED_SCHEMA).drop(
        "micro_batch"
    )


def republish(trades: DataFrame, topic: Topic, id_column: str = "line_id") -> None:
    """Republish stored trades as messages so that streaming consumers can replay history."""
    topic.publish(
        trades.selectExpr(
            f"{identifier(id_column)} AS source_id",
            f"{encode_message()} AS payload",
            "false AS dead_letter",
        )
    )


def read_raw_table(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read a raw zone stored as a table. Backfilled rows have a partition and offset, not a line id."""
    return tables.to_trade_messages(
        tables.read_with_schema(spark, raw_path, "raw_trades", _ORIGIN_SCHEMA)
    )


def backfill(
    records: DataFrame,
    raw_path: str,
    history: DataFrame | None = None,
    rules: ValidationRules = DEFAULT_RULES,
) -> int:
    """Append the topic's clean trades that are missing from the raw table and return the count.

    `history` holds raw rows that belong to the zone but are stored elsewhere, such as in a
    read-only archive. The backfill is idempotent: appended rows count as ingested, so a rerun
    appends nothing and retrying an interrupted run appends only the remaining rows.
    """
    spark = records.sparkSession
    storage.create_directory(spark, raw_path)
    raw_trades = read_raw_table(spark, raw_path).select(*TRADE_FIELDS)
    if history is not None:
        raw_trades = raw_trades.union(history.select(*TRADE_FIELDS))
    published_trades = materialize(clean_records(records, rules).drop("appended_at"))
    write_metrics = Observation()
    find_missing_trades(published_trades, clean(raw_trades, rules)).selectExpr(
        "current_timestamp() AS landed_at",
        "symbol",
        "string(price) AS price",
        "string(volume) AS volume",
        "side",
        "`timestamp` AS timestamp_text",
        "partition_id",
        "record_offset",
    ).observe(write_metrics, *alias_columns(rows="count(*)")).write.mode(
        "append"
    ).parquet(
        raw_path
    )
    log.info("Backfilled %d trades into %s", write_metrics.get["rows"], raw_path)
    return write_metrics.get["rows"]
