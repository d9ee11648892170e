"""Committed offsets and lag for a topic's consumer groups."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.bounded import broadcast_if_small, fetch
from tradewatch.functions.literals import nested_literal, text
from tradewatch.operators.columns import aggregate
from tradewatch.operators.segments import with_segment

# A total ordering of records that preserves arrival order within each partition.
ARRIVAL_ORDER = ("record_offset", "partition_id")


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the last committed `next_offset` per group and partition, even if it is a rewind."""
    return aggregate(
        commits,
        ["group_name", "partition_id"],
        next_offset="max_by(next_offset, commit_id)",
    )


def get_group_offsets(commits: DataFrame, group: str) -> dict[int, int]:
    """Return a consumer group's next offset for each partition on which it has committed."""
    offsets = get_committed_offsets(commits.filter(f"group_name = {text(group)}")).drop(
        "group_name"
    )
    return dict(fetch(offsets, "topic partitions"))


def is_unread(next_offsets: Mapping) -> str:
    """Build a SQL predicate for records at or after their partition's next offset (null if none)."""
    offset_map = nested_literal(next_offsets, "map<string,bigint>")
    return f"record_offset >= try_element_at({offset_map}, string(partition_id))"


def with_commit(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Add the `micro_batch` and `next_offset` of the first commit past each record.

    `commits` must come from a single consumer. Both columns are null for uncommitted records.
    """
    previous_offset = (
        "lag(next_offset) OVER (PARTITION BY partition_id ORDER BY next_offset)"
    )
    offset_ranges = commits.selectExpr(
        "partition_id AS _partition",
        f"{previous_offset} AS _from",
        "micro_batch",
        "next_offset",
    )
    join_condition = """partition_id = _partition AND record_offset < next_offset
        AND (record_offset >= _from OR _from IS NULL)"""
    joined = records.join(
        broadcast_if_small(offset_ranges), F.expr(join_condition), "left"
    )
    return joined.drop("_partition", "_from")


def compute_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute consumer lag per group and partition. Lag is zero where a group has no commit.

    Offsets have gaps, so records are counted. Each segment between adjacent committed offsets is
    aggregated once, regardless of the number of groups, and each group sums its unread segments.
    """
    committed_offsets = get_committed_offsets(commits)
    boundaries = committed_offsets.selectExpr("partition_id", "next_offset AS cut")
    segments = aggregate(
        with_segment(records, boundaries, "partition_id", "record_offset"),
        ["partition_id", "segment_start"],
        records="count(*)",
        bytes="coalesce(sum(length(payload)), 0)",
        oldest="min(appended_at)",
    )
    partitions = aggregate(
        segments,
        ["partition_id"],
        stretches="collect_list(struct(segment_start, records, bytes, oldest))",
    )
    groups = commits.selectExpr("collect_set(group_name)").scalar()
    group_partitions = partitions.withColumn("group_name", F.explode(groups))
    return (
        group_partitions.join(committed_offsets, ["group_name", "partition_id"], "left")
        .selectExpr(
            "*", "filter(stretches, s -> s.segment_start >= next_offset) AS ahead"
        )
        .selectExpr(
            "group_name",
            "partition_id",
            "next_offset",
            "aggregate(ahead, 0L, (total, s) -> total + s.records) AS unread_records",
            "aggregate(ahead, 0L, (total, s) -> total + s.bytes) AS unread_bytes",
            "array_min(ahead.oldest) AS oldest_unread_at",
        )
    )
