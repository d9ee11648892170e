"""Streaming ingestion: ticker frames to topic, topic to raw zone, and raw zone to clean zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tradewatch import defaults
from tradewatch.functions.clock import utc_date
from tradewatch.functions.messages import TRADE_FIELDS, encode_message
from tradewatch.operators import frames as feed
from tradewatch.operators.columns import alias_columns
from tradewatch.operators.decoding import decode_lines, decode_records
from tradewatch.operators.validation import DEFAULT_RULES, ValidationRules, clean
from tradewatch.sources import storage, tables
from tradewatch.sources.commits import CommitLog
from tradewatch.sources.sinks import batch_folder, batch_sink, file_sink, read_batches
from tradewatch.sources.topics import Topic
from tradewatch.sources.zones import CLEAN_SCHEMA
from tradewatch.workspace import cached

_FAILURE_FIELDS = ("frame_id", "outcome", "field_name", "payload")


def normalize_feed(
    frames: DataFrame,
    topic: Topic,
    checkpoint: str,
    products: feed.Subscription = defaults.SYMBOLS,
    trace: bool = False,
) -> DataStreamWriter:
    """Publish one message for each frame that is a trade in one of `products`.

    Frames that fail parsing or conversion are counted in the query's progress metrics and sent as
    dead letters with the failure reason. With `trace`, messages also include their `frame_id`, so
    downstream stages can trace them back to the source frame.
    """
    fields = (*TRADE_FIELDS, "frame_id") if trace else TRADE_FIELDS
    classified = feed.apply_subscription(feed.classify_frames(frames), products)
    messages = classified.filter(f"outcome = 'trade' OR {feed.HAS_FAILED}").selectExpr(
        "frame_id AS source_id",
        f"IF(outcome = 'trade', {encode_message(fields)}, {encode_message(_FAILURE_FIELDS)})"
        " AS payload",
        "outcome != 'trade' AS dead_letter",
    )
    metrics = alias_columns(
        published="count_if(NOT dead_letter)", failed_frames="count_if(dead_letter)"
    )
    return topic.sink(messages.observe("frames", *metrics), checkpoint)


def get_quarantine_path(raw_path: str) -> str:
    """Return the quarantine path for unreadable payloads, a sibling of the raw zone directory."""
    return f"{raw_path.rstrip('/')}-unreadable"


def get_ingest_commit_log(
    progress_dir: str, group: str = defaults.CONSUMER_GROUP
) -> CommitLog:
    """Return the commit log written by `ingest_to_raw_zone`."""
    return CommitLog(f"{progress_dir}/commits", group)


def ingest_to_raw_zone(
    records: DataFrame,
    raw_path: str,
    progress_dir: str,
    lines_per_file: int = defaults.BATCH_SIZE,
    group: str = defaults.CONSUMER_GROUP,
) -> DataStreamWriter:
    """Append each payload that is a single JSON object to the raw zone as one unvalidated line.

    Each micro-batch is decoded once. Its JSON lines are written, its other records are quarantined
    unchanged with a reason, and only then are offsets committed for `group`. Each step writes its
    directory atomically and is skipped on retry if already done, so raw files are immutable. Line
    breaks in valid JSON can only be whitespace, so replacing them with spaces changes no values.
    """
    spark = records.sparkSession
    has_output = storage.exists(spark, batch_folder(raw_path, 0))
    has_checkpoint = storage.exists(spark, f"{progress_dir}/_progress/offsets")
    if (has_output and not has_checkpoint) or storage.is_stream_output(spark, raw_path):
        raise ValueError(
            f"{raw_path} was written under another checkpoint than {progress_dir}."
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = decode_records(batch, fields=()).selectExpr(
            *records.columns,
            """CASE
                WHEN payload IS NULL THEN 'no_payload'
                WHEN message IS NULL THEN 'not_utf8'
                WHEN NOT is_object THEN 'not_an_object'
            END AS reason""",
        )
        with cached(classified):
            line_expr = "replace(replace(string(payload), chr(10), ' '), chr(13), ' ')"
            lines = classified.filter("reason IS NULL").selectExpr(line_expr)
            for path, write_fn in (
                (
                    raw_path,
                    lines.write.option("maxRecordsPerFile", lines_per_file).text,
                ),
                (
                    get_quarantine_path(raw_path),
                    classified.filter("reason IS NOT NULL").write.parquet,
                ),
            ):
                storage.write_directory_atomically(
                    spark, batch_folder(path, batch_id), write_fn
                )
            get_ingest_commit_log(progress_dir, group).commit(classified, batch_id)

    storage.create_directory(spark, raw_path)
    return batch_sink(records, progress_dir, write_batch)


def read_quarantined_records(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read the records quarantined by `ingest_to_raw_zone`, with their `reason`."""
    schema = f"{tables.SCHEMAS['topic_records']}, reason string"
    return read_batches(spark, get_quarantine_path(raw_path), schema).drop(
        "micro_batch"
    )


def clean_new_files(
    lines: DataFrame,
    clean_path: str,
    checkpoint: str,
    rules: ValidationRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Validate new raw lines and append the clean trades as Parquet, partitioned by `trade_date`."""
    trades = clean(decode_lines(lines).select("object_key", *TRADE_FIELDS), rules)
    dated_trades = trades.selectExpr("*", f"{utc_date('ts')} AS trade_date")
    rebalanced = dated_trades.hint("rebalance", "trade_date")
    return file_sink(rebalanced, clean_path, checkpoint).partitionBy("trade_date")


def read_partitioned_clean_zone(spark: SparkSession, clean_path: str) -> DataFrame:
    """Read the zone written by `clean_new_files`. Filters on `trade_date` use partition pruning."""
    schema = f"object_key string, {CLEAN_SCHEMA}, trade_date date"
    return spark.read.schema(schema).parquet(clean_path)
