"""Tests for Spark Kafka connector options and rows. No broker is contacted; the address is fake."""

import json

import pytest

from tests.builders import at
from tests.comparing import assert_same_rows
from tradewatch.sources.topics import FolderTopic, KafkaTopic, open_topic

TOPIC = KafkaTopic("broker.invalid:9092", partitions=3, records_per_batch=500)


def test_open_topic_resolves_kafka_and_folder_uris():
    assert open_topic("kafka://a:1,b:2/trades") == KafkaTopic("a:1,b:2", "trades")
    assert open_topic("kafka://a:1").name == "stock-data"
    assert open_topic("hdfs://lake/topic") == FolderTopic("hdfs://lake/topic")


def test_writer_options_set_five_retries():
    expected = {"kafka.bootstrap.servers": "broker.invalid:9092", "kafka.retries": "5"}
    assert TOPIC.writer_options() == expected


def test_consumer_group_starts_at_committed_or_latest_offsets():
    assert TOPIC.group_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.group.id": "stock-consumer-group",
        "subscribe": "stock-data",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    starting_offsets = json.loads(TOPIC.group_options({1: 42})["startingOffsets"])
    assert starting_offsets == {"stock-data": {"0": -1, "1": 42, "2": -1}}
    with pytest.raises(ValueError, match="number of partitions"):
        KafkaTopic("broker.invalid:9092").group_options({1: 42})


def test_messages_are_unkeyed_and_dead_letters_use_separate_topic(spark):
    messages_df = spark.createDataFrame(
        [(7, b"{}", False), (8, b"?", True)],
        "source_id bigint, payload binary, dead_letter boolean",
    )
    kafka_df = TOPIC.to_connector(messages_df)
    assert kafka_df.columns == ["topic", "value", "headers"]
    assert_same_rows(
        kafka_df,
        [
            ("stock-data", b"{}", [{"key": "source_id", "value": b"7"}]),
            ("stock-data.dead-letters", b"?", [{"key": "source_id", "value": b"8"}]),
        ],
    )


def test_from_connector_converts_kafka_rows_to_topic_records(spark):
    kafka_df = spark.createDataFrame(
        [(None, b"{}", "stock-data", 2, 99, at(1), 0)],
        "key binary, value binary, topic string, partition int, offset bigint,"
        " timestamp timestamp, timestampType int",
    )
    assert_same_rows(KafkaTopic.from_connector(kafka_df), [(2, 99, at(1), b"{}")])
