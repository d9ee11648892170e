"""Queries on the exchange's ticker feed, including the end-to-end anomaly ranking pipeline."""

from pyspark.sql import DataFrame, SparkSession

from tradewatch import defaults
from tradewatch.functions.literals import nested_literal
from tradewatch.functions.messages import TRADE_FIELDS
from tradewatch.jobs import cleaning, end_to_end, ingestion
from tradewatch.operators import frames
from tradewatch.operators.decoding import decode_records, cast_numeric_fields
from tradewatch.operators.validation import online_products
from tradewatch.plans.results import with_output_schema
from tradewatch.sources import models, tables, zones
from tradewatch.sources.topics import BROKERS_CONFIG_KEY, FolderTopic, KafkaTopic
from tradewatch.streaming import ingest, run
from tradewatch.workspace import generate_run_subdir_path


def _read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "ticker_frames")


def _frame_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.stream_table(spark, data_dir, "ticker_frames")


def _published_trades(
    spark: SparkSession, data_dir: str, products: frames.Subscription
) -> DataFrame:
    output_dir = generate_run_subdir_path(spark, "feed")
    topic = FolderTopic(f"{output_dir}/topic")
    feed = _frame_stream(spark, data_dir)
    run(ingest.normalize_feed(feed, topic, f"{output_dir}/progress", products))
    messages = cast_numeric_fields(decode_records(topic.read_with_sources(spark)))
    return messages.withColumnRenamed("source_id", "frame_id").select(
        "frame_id", *TRADE_FIELDS
    )


def normalize_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed's trades for the five default symbols, and read the messages back."""
    return _published_trades(spark, data_dir, defaults.SYMBOLS)


def subscribe_listed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed's trades for every online product, and read the messages back."""
    products = online_products(tables.read_table(spark, data_dir, "products"))
    return _published_trades(spark, data_dir, products)


def relay_live_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the feed through a broker to a raw zone, and read the landed trades back.

    Uses the Kafka cluster configured in `spark.tradewatch.brokers`, falling back to a file-based
    topic if it is unset.
    """
    output_dir = generate_run_subdir_path(spark, "relay")
    brokers = spark.conf.get(BROKERS_CONFIG_KEY, None)
    topic = KafkaTopic(brokers) if brokers else FolderTopic(f"{output_dir}/topic")
    raw_path = f"{output_dir}/{defaults.RAW_PREFIX}"
    ingestion.publish_and_land(
        _frame_stream(spark, data_dir), topic, raw_path, f"{output_dir}/progress"
    )
    return zones.read_raw_zone(spark, raw_path)


def quarantine_bad_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine frames that cannot be parsed as trades, with the failure reason."""
    failed_frames = frames.get_failed_frames(_read_frames(spark, data_dir))
    return cleaning.quarantine(
        failed_frames, generate_run_subdir_path(spark, "bad-frames")
    )


def feed_outcomes_by_connection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each connection's frames by outcome: a trade, or the reason it was not one."""
    return frames.outcomes_by_connection(_read_frames(spark, data_dir))


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than ten minutes in each product's ticker messages."""
    return frames.find_ticker_gaps(_read_frames(spark, data_dir))


def ingest_feed_to_clean_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed through the topic and raw zone into a clean zone, and read it back."""
    lake = end_to_end.Lake(generate_run_subdir_path(spark, "lake"))
    end_to_end.ingest_feed(_frame_stream(spark, data_dir), lake)
    return zones.read_clean_zone(spark, lake.path("clean"))


@with_output_schema(
    "anomaly_rank bigint, frame_id bigint, symbol string, side string, price double, volume double",
    "ts timestamp, centers array<array<double>>, cluster int, anomaly_score double",
)
def feed_to_ranked_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the feed and return ranked anomalies with the fitted centres."""
    lake = end_to_end.Lake(generate_run_subdir_path(spark, "lake"))
    ranked = end_to_end.run_all(_frame_stream(spark, data_dir), lake, "feed_scores")
    model = models.load_newest(spark, f"{lake.path('models')}/model")
    return ranked.selectExpr(
        "*", f"{nested_literal(model.centers, 'array<array<double>>')} AS centers"
    )
