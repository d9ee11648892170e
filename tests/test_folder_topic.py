"""Tests for publishing to a folder-backed topic, using synthetic messages."""

from pathlib import Path

import pytest

from tradewatch.sources.topics import FolderTopic, DeliveryReceipt
from tradewatch.streaming import run
from tradewatch.workspace import get_shared_dir


def messages(spark, count):
    return spark.range(count).selectExpr(
        "-id AS source_id", "binary(string(id)) AS payload", "false AS dead_letter"
    )


def test_publish_uses_more_write_tasks_than_topic_partitions(spark, setting, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    topic = FolderTopic(str(tmp_path), partitions=2)
    shared_dir = Path(get_shared_dir(spark))
    existing_files = set(shared_dir.rglob("part-*"))
    for count in (3000, 0, 50):
        topic.publish(messages(spark, count))

    assert len(list(tmp_path.glob("delivery-*0/part-*"))) > topic.partitions
    assert set(shared_dir.rglob("part-*")) <= existing_files
    records = topic.read_with_sources(spark).orderBy("record_offset").collect()
    assert (
        len({row.record_offset for row in records})
        == topic.receipt(spark).messages
        == 3050
    )
    for delivery in (records[:3000], records[3000:]):
        assert delivery == sorted(
            delivery, key=lambda row: (row.partition_id, row.source_id)
        )
        assert sorted(int(row.payload) for row in delivery) == list(
            range(len(delivery))
        )


def test_streaming_one_file_per_batch_preserves_offset_order(spark, setting, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    topic = FolderTopic(f"{tmp_path}/topic", partitions=1, files_per_batch=1)
    batches = []
    topic.publish(messages(spark, 800))
    writer = topic.stream(spark).writeStream.option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    run(writer.foreachBatch(lambda batch_df, _: batches.append(batch_df.collect())))
    assert len(batches) > 1
    assert [row.record_offset for batch in batches for row in batch] == list(range(800))


def test_publish_sorts_once_from_one_materialized_copy(spark, tmp_path, written_plans):
    FolderTopic(str(tmp_path)).publish(messages(spark, 100))
    assert [plan.count("Sort [") for plan in written_plans] == [0, 1]
    assert "Exchange" not in written_plans[-1]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_offsets_are_contiguous_with_null_duplicate_and_skewed_ids(
    spark, setting, tmp_path, adaptive
):
    setting("spark.sql.adaptive.enabled", adaptive)
    setting("spark.sql.shuffle.partitions", "40")
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    messages_df = spark.range(30_000).selectExpr(
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id div 2 END AS source_id",
        "IF(id % 11 = 0, NULL, concat(X'FF', binary(string(id div 2)))) AS payload",
        "CASE id % 3 WHEN 0 THEN true WHEN 1 THEN false END AS dead_letter",
    )
    topic = FolderTopic(str(tmp_path))
    topic.publish(messages_df)

    published_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    records = published_df.orderBy("record_offset").collect()
    assert [row.record_offset for row in records] == list(range(30_000))
    sort_keys = [
        (row.partition_id, row.source_id is not None, row.source_id) for row in records
    ]
    assert sort_keys == sorted(sort_keys)
    assert messages_df.exceptAll(published_df.select(messages_df.columns)).isEmpty()
    assert topic.receipt(spark) == DeliveryReceipt(None, 20_000, 10_000)
