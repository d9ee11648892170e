"""Split each topic partition into fixed-size batches of messages.

Keying state by partition would send all messages of a hot partition through one task. Instead,
messages are counted per block of offsets, a running total gives each block's start position, and
the blocks are numbered in parallel. Only each partition's incomplete batch is carried forward.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tradewatch import defaults
from tradewatch.bounded import broadcast_if_small
from tradewatch.functions.clock import floor_div
from tradewatch.functions.messages import batch_label
from tradewatch.operators.columns import aggregate
from tradewatch.operators.decoding import decode_records
from tradewatch.sources.sinks import batch_folder, batch_sink, read_batches
from tradewatch.workspace import cached

OFFSETS_PER_BLOCK = 16_384

_BATCH_SCHEMA = (
    "partition_id bigint, batch_number bigint, first_offset bigint, last_offset bigint,"
    " flushed_at timestamp, batch_label string,"
    " messages array<struct<record_offset: bigint, appended_at: timestamp, message: string>>,"
    " is_full boolean"
)
_ENTRY_STRUCT_EXPR = "struct(record_offset, appended_at, message)"


def _compute_block_starts(
    messages: DataFrame, pending_batches: DataFrame | None, size: int
) -> DataFrame:
    """Compute each block's start position and flag the last block of each partition.

    A pending batch is added as a null block that represents all messages before this micro-batch.
    """
    blocks = aggregate(
        messages,
        ["partition_id", "block"],
        size="count(*)",
        low="min(record_offset)",
        high="max(record_offset)",
    )
    if pending_batches is not None:
        prior_totals = pending_batches.selectExpr(
            "partition_id",
            f"batch_number * {size} + size(messages) AS size",
            "last_offset AS high",
        )
        blocks = blocks.unionByName(prior_totals, allowMissingColumns=True)
    window_spec = "OVER (PARTITION BY partition_id ORDER BY block)"
    offset_error = (
        "raise_error('Partition ' || partition_id || ' went back to offset ' || low)"
    )
    return blocks.selectExpr(
        "*",
        f"IF(low <= lag(high) {window_spec}, {offset_error}, sum(size) {window_spec} - size) AS start",
        f"lead(size) {window_spec} IS NULL AS is_last",
    )


def _split_into_batches(
    messages: DataFrame, pending_batches: DataFrame | None, size: int, prefix: str
) -> DataFrame:
    """Return the newly completed batches, plus one incomplete (possibly empty) batch per partition."""
    blocks = broadcast_if_small(_compute_block_starts(messages, pending_batches, size))
    index_in_block = "row_number() OVER (PARTITION BY partition_id, block ORDER BY record_offset) - 1"
    numbered = (
        messages.selectExpr(
            "*", f"{index_in_block} AS within", f"{_ENTRY_STRUCT_EXPR} AS entry"
        )
        .join(blocks, ["partition_id", "block"])
        .selectExpr(
            "partition_id", "start + within AS position", "record_offset", "entry"
        )
    )
    # Add a placeholder after each partition's last message so its next batch exists even if empty.
    last_blocks = blocks.filter("is_last")
    numbered = numbered.union(
        last_blocks.selectExpr("partition_id", "start + size", "high", "NULL")
    )
    if pending_batches is not None:
        pending_messages = pending_batches.selectExpr(
            "partition_id",
            f"batch_number * {size} AS start",
            "explode(messages) AS entry",
        )
        numbered = numbered.union(
            pending_messages.selectExpr(
                "partition_id", "start", "entry.record_offset", "entry"
            )
        )
    batches = aggregate(
        numbered,
        ["partition_id", f"position div {size} AS batch_number"],
        last_offset="max(record_offset)",
        messages="sort_array(collect_list(entry))",
    )
    flushed_at = f"get(messages, {size - 1}).appended_at"
    return batches.selectExpr(
        "*",
        "get(messages, 0).record_offset AS first_offset",
        f"{flushed_at} AS flushed_at",
        f"{batch_label(prefix, flushed_at)} AS batch_label",
        f"size(messages) = {size} AS is_full",
    )


def _write_micro_batch(
    records: DataFrame,
    batch_id: int,
    folder: str,
    size: int,
    prefix: str,
    block_size: int,
) -> None:
    pending_batches = None
    if batch_id > 0:
        previous_path = batch_folder(f"{folder}/batches", batch_id - 1)
        pending_batches = (
            records.sparkSession.read.schema(_BATCH_SCHEMA)
            .parquet(previous_path)
            .filter("NOT is_full")
        )
    json_objects = decode_records(records, fields=()).filter("is_object")
    messages = json_objects.selectExpr(
        "* EXCEPT (payload, is_object)",
        f"{floor_div('record_offset', block_size)} AS block",
    )
    with cached(messages):
        writer = (
            _split_into_batches(messages, pending_batches, size, prefix)
            .write.mode("overwrite")
            .partitionBy("is_full")
        )
        writer.parquet(batch_folder(f"{folder}/batches", batch_id))


def write_fixed_size_batches(
    records: DataFrame,
    folder: str,
    size: int = defaults.BATCH_SIZE,
    prefix: str = defaults.RAW_PREFIX,
    offsets_per_block: int = OFFSETS_PER_BLOCK,
) -> DataStreamWriter:
    """Write each partition's JSON objects as labelled batches of exactly `size` messages.

    Offsets must increase across micro-batches, as they do in a topic; otherwise the query fails.
    """
    write_batch = partial(
        _write_micro_batch,
        folder=folder,
        size=size,
        prefix=prefix,
        block_size=offsets_per_block,
    )
    return batch_sink(records, folder, write_batch)


def read_full_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per full batch, with its offsets, flush time, label and `messages`."""
    batches = read_batches(spark, f"{folder}/batches", _BATCH_SCHEMA)
    return batches.filter("is_full").drop("is_full", "micro_batch")
