"""Queries on the trade topic: ingestion, offset tracking, reconciliation and live monitoring."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession

from tradewatch import defaults
from tradewatch.functions.messages import TRADE_FIELDS
from tradewatch.functions.values import decode_utf8
from tradewatch.jobs import ingestion
from tradewatch.operators import offsets, reconciliation
from tradewatch.operators.decoding import cast_numeric_fields
from tradewatch.operators.scoring import score
from tradewatch.operators.validation import clean_records
from tradewatch.plans import inputs
from tradewatch.sources import tables, zones
from tradewatch.sources.topics import FolderTopic
from tradewatch.streaming import count_batches, ingest, live_scoring, monitors, run
from tradewatch.streaming.inbox import Inbox
from tradewatch.workspace import materialize, generate_run_subdir_path

CATCH_UP_BATCHES = 4

log = logging.getLogger(__name__)


def _scored_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = clean_records(inputs.trade_topic(data_dir).stream(spark))
    return score(trades, inputs.load_latest_model(spark, data_dir))


def land_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the full topic into a raw zone of newline-delimited JSON and return its contents.

    The job's default of 100 lines per file suits a low-volume live stream. This query ingests days
    of backlog at once, so it writes larger files.
    """
    work_dir = generate_run_subdir_path(spark, "landing")
    raw_path = f"{work_dir}/{defaults.RAW_PREFIX}"
    topic = inputs.trade_topic(data_dir)
    checkpoint_dir = f"{work_dir}/progress"
    ingestion.land_topic(
        spark, topic, raw_path, checkpoint_dir, ingestion.LINES_PER_LARGE_FILE
    )
    return zones.read_raw_zone(spark, raw_path)


def count_batches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each partition into labelled batches of 100 messages and return the full batches."""
    work_dir = generate_run_subdir_path(spark, "count-batches")
    records = inputs.trade_topic(data_dir).read(spark)
    inbox = Inbox(spark, f"{work_dir}/inbox", records.schema)
    inbox.feed(
        count_batches.write_fixed_size_batches(inbox.stream(), work_dir),
        records,
        offsets.ARRIVAL_ORDER,
    )
    return count_batches.read_full_batches(spark, work_dir).drop("messages")


def resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the ingestion consumer group from its committed offsets and return the new records."""
    work_dir = generate_run_subdir_path(spark, "resumed")
    commits = tables.read_table(spark, data_dir, "offset_commits")
    ingestion.resume_consumer(spark, inputs.trade_topic(data_dir), commits, work_dir)
    return ingestion.read_delivered(spark, work_dir)


def catch_up_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the consumer group's backlog in four bounded batches and return each record's status.

    A record is `landed` unless it was quarantined. Its batch number and the offset that batch
    committed for its partition are read from the commit log.
    """
    work_dir = generate_run_subdir_path(spark, "catch-up")
    join_keys = ["partition_id", "record_offset"]
    raw_path = f"{work_dir}/{defaults.RAW_PREFIX}"
    checkpoint_dir = f"{work_dir}/progress"
    topic = inputs.trade_topic(data_dir)
    commits = tables.read_table(spark, data_dir, "offset_commits")
    backlog_df = ingestion.backlog(topic.read(spark), commits).select(join_keys)
    batch_size = max(math.ceil(backlog_df.count() / CATCH_UP_BATCHES), 1)
    ingestion.catch_up(topic, commits, raw_path, checkpoint_dir, batch_size)
    status_df = backlog_df.join(
        ingest.read_quarantined_records(spark, raw_path), join_keys, "left"
    )
    return offsets.with_commit(
        status_df, ingest.get_ingest_commit_log(checkpoint_dir).read(spark)
    ).selectExpr(
        *join_keys,
        "reason IS NULL AS landed",
        "micro_batch AS batch_number",
        "next_offset AS committed_offset",
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in records and bytes for each consumer group and partition."""
    records = tables.read_table(spark, data_dir, "topic_records")
    return offsets.compute_consumer_lag(
        records, tables.read_table(spark, data_dir, "offset_commits")
    )


def reconcile_topic_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's ingested, missing and duplicated trades per date and symbol."""
    published = clean_records(inputs.trade_topic(data_dir).read(spark))
    published_keys = materialize(published.select(*reconciliation.TRADE_KEY))
    return reconciliation.reconcile(published_keys, inputs.trades(spark, data_dir))


def backfill_raw_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing trades from the topic into the raw zone and return the appended rows.

    The zone consists of the table `raw_trades`, which is neither modified nor copied, and a new
    directory for the appended rows.
    """
    raw_path = generate_run_subdir_path(spark, "backfilled")
    records = inputs.trade_topic(data_dir).read(spark)
    ingestion.backfill(records, raw_path, history=inputs.raw_trades(spark, data_dir))
    backfilled_df = cast_numeric_fields(ingestion.read_raw_table(spark, raw_path))
    return backfilled_df.select("partition_id", "record_offset", *TRADE_FIELDS)


def republish_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the clean trades to a topic and return each message as a string."""
    topic = FolderTopic(generate_run_subdir_path(spark, "republished"))
    ingestion.republish(inputs.trades(spark, data_dir), topic)
    records = topic.read_with_sources(spark)
    return records.selectExpr(
        "source_id AS line_id", f"{decode_utf8('payload')} AS message"
    )


def score_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic with the latest model, write an alert per anomaly, and return the scores."""
    work_dir = generate_run_subdir_path(spark, "live-scores")
    scored_path = f"{work_dir}/scored"
    checkpoint_dir = f"{work_dir}/progress"
    records = inputs.trade_topic(data_dir).stream(spark)
    model = inputs.load_latest_model(spark, data_dir)
    run(
        live_scoring.score_topic(
            records, model, scored_path, f"{checkpoint_dir}/scored"
        ),
        live_scoring.write_alerts(
            spark, scored_path, f"{work_dir}/alerts", f"{checkpoint_dir}/alerts"
        ),
    )
    return live_scoring.read_scored(spark, scored_path)


def anomaly_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics per symbol over five-minute windows, allowing one hour of lateness."""
    work_dir = generate_run_subdir_path(spark, "monitor")
    run(monitors.update_windows(_scored_stream(spark, data_dir), work_dir))
    log.info(
        "%d trades came too late for their window",
        monitors.count_late_trades(spark, work_dir),
    )
    return monitors.read_windows(spark, work_dir)


def closed_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each five-minute window once a one-hour watermark closes it, and return the output."""
    work_dir = generate_run_subdir_path(spark, "closed-windows")
    records = inputs.trade_topic(data_dir).read(spark)
    inbox = Inbox(spark, f"{work_dir}/inbox", records.schema)
    scored = score(
        clean_records(inbox.stream()), inputs.load_latest_model(spark, data_dir)
    )
    window_writer = monitors.write_closed_windows(
        scored, f"{work_dir}/windows", f"{work_dir}/progress"
    )
    inbox.feed(window_writer, records, ["appended_at", *offsets.ARRIVAL_ORDER])
    return monitors.read_closed_windows(spark, f"{work_dir}/windows")


def dashboard_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily metrics per symbol, including late trades, and return the final table."""
    work_dir = generate_run_subdir_path(spark, "dashboard")
    run(monitors.update_dashboard(_scored_stream(spark, data_dir), work_dir))
    return monitors.read_dashboard(spark, work_dir)
