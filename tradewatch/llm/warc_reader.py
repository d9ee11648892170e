"""Read WARC archives in parallel byte ranges, with verified record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload.
However, the first record starts at byte 0, and each record's length gives the next one's offset.
Tasks list every candidate with its successor, and only those reachable from byte 0 are read.
"""

import math
from collections.abc import Iterator
from contextlib import closing

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.llm.joins import lookup_join, store
from tradewatch.llm.tasks import BATCH_BYTES, Batches, Columns, map_batches
from tradewatch.llm.warc_format import ByteRange
from tradewatch.llm.warc_writer import base32
from tradewatch.workspace import materialize

RANGE_BYTES = 8 * 1024 * 1024
MAX_TASKS = 100_000

_CANDIDATE_SCHEMA = "file string, size long, offset long, successor long, exit long"
_RECORD_SCHEMA = """file string, offset long, damaged boolean, headers map<string, string>,
    http_head string, payload binary"""
_DAMAGED_RECORD = {"headers": None, "http_head": None, "payload": None}


def _open_ranges(batches: Batches, range_bytes: int) -> Iterator[tuple[str, ByteRange]]:
    """Open a reader per (`file`, `size`, `offset`) row, from the offset to the end of its range."""
    for batch in batches:
        for row in batch.to_pylist():
            stop = (row["offset"] // range_bytes + 1) * range_bytes
            with closing(
                ByteRange(row["file"], row["size"], row["offset"], stop)
            ) as reader:
                yield row["file"], reader


def _find_exit_offsets(
    offsets: np.ndarray, successors: np.ndarray, stop: int
) -> np.ma.MaskedArray:
    """Find where each candidate's chain exits the range by pointer jumping; mask broken chains."""
    pointers = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(
        offsets[pointers] == successors, pointers, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return np.ma.masked_less(successors[pointers], stop)


def _scan_candidates(batches: Batches, range_bytes: int) -> Iterator[Columns]:
    for file, reader in _open_ranges(batches, range_bytes):
        if candidates := list(reader.candidates()):
            offsets, successors = np.array(candidates).T
            yield {
                "file": [file] * len(candidates),
                "size": [reader.size] * len(candidates),
                "offset": offsets,
                "successor": successors,
                "exit": _find_exit_offsets(offsets, successors, reader.stop),
            }


def _resolve_entry_offsets(
    candidates: DataFrame, max_ranges_per_file: int
) -> DataFrame:
    """Return the offsets at which the record chain from byte 0 enters each subsequent range.

    Uses pointer jumping over only the candidates that are entry points to a range. Each iteration
    marks the jump targets of reachable candidates as reachable, then doubles the jump distance.
    """
    join_keys = ["file", "offset"]
    entries = candidates.selectExpr(
        "file", "explode(array(0L, exit)) AS `offset`"
    ).distinct()
    chain = candidates.join(entries, join_keys, "left_semi").selectExpr(
        "file", "size", "`offset`", "exit", "exit AS jump", "`offset` = 0 AS reached"
    )
    for _ in range(math.ceil(math.log2(max(max_ranges_per_file - 1, 1)))):
        chain = materialize(chain)
        reachable = chain.filter("reached").selectExpr(
            "file", "jump AS `offset`", "true AS marked"
        )
        next_jumps = chain.selectExpr("file", "`offset` AS jump", "jump AS doubled")
        chain = (
            chain.join(reachable, join_keys, "left")
            .join(next_jumps, ["file", "jump"], "left")
            .withColumns(
                {"jump": F.col("doubled"), "reached": F.coalesce("marked", "reached")}
            )
            .select(chain.columns)
        )
    return chain.filter("reached AND exit < size").selectExpr(
        "file", "size", "exit AS `offset`"
    )


def _read_records(batches: Batches, range_bytes: int) -> Iterator[Columns]:
    def to_columns(rows: list[dict]) -> Columns:
        return {name: [row[name] for row in rows] for name in rows[0]}

    for file, reader in _open_ranges(batches, range_bytes):
        rows, buffered_bytes = [], 0
        for offset, record in reader.records():
            if buffered_bytes >= BATCH_BYTES:
                yield to_columns(rows)
                rows, buffered_bytes = [], 0
            content = record or _DAMAGED_RECORD
            rows.append(
                {"file": file, "offset": offset, "damaged": not record, **content}
            )
            buffered_bytes += len(content["payload"] or b"") + 1024
        yield to_columns(rows)


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all records from the archives at `path`, either uncompressed or gzipped per record.

    Returns `file`, `offset`, `damaged`, `headers` (keyed by lowercase name), `http_head` (null
    unless the block is an HTTP message) and `payload` (the remaining raw bytes of the block).
    Record-like text inside a payload is never returned as a record.

    A truncated or invalid file produces one `damaged` row with no content. The rest of that file is
    skipped because it cannot be verified. Empty files produce no rows. Tasks read `range_bytes` at
    a time through PyArrow, which needs access to the underlying storage.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    range_count_sql = f"ceil(size / {range_bytes})"
    files, stats = store(
        listing.selectExpr("path AS file", "length AS size").filter("size > 0"),
        ranges=f"coalesce(sum({range_count_sql}), 1)",
        most_ranges=f"coalesce(max({range_count_sql}), 1)",
    )
    num_tasks = min(stats["ranges"], MAX_TASKS)
    ranges = files.selectExpr(
        "*", f"explode(sequence(0, size - 1, {range_bytes})) AS `offset`"
    )
    candidates = map_batches(
        ranges.repartition(num_tasks),
        lambda batches: _scan_candidates(batches, range_bytes),
        _CANDIDATE_SCHEMA,
    )
    entries = files.withColumn("offset", F.lit(0)).unionByName(
        _resolve_entry_offsets(materialize(candidates), stats["most_ranges"])
    )
    return map_batches(
        entries.repartition(num_tasks),
        lambda batches: _read_records(batches, range_bytes),
        _RECORD_SCHEMA,
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Build an index of response and revisit records with their payload metadata.

    Returns `page_id`, `payload_bytes`, `payload_digest` (Base32 SHA-1), `record_type` and
    `refers_to`. Size and digest are computed from the bytes read. A revisit inherits both from the
    response it references, whose page id goes in `refers_to`; all three are null if that response
    is missing. A damaged archive fails the job.
    """
    headers = F.col("headers")
    payload = F.col("payload")
    error = F.raise_error(
        F.format_string("%s is damaged at byte %d.", "file", "offset")
    )
    entries = materialize(
        records.select(
            headers["page-id"].try_cast("long").alias("page_id"),
            F.octet_length(payload).cast("long").alias("payload_bytes"),
            F.sha1(payload).alias("payload_digest"),
            F.when(F.col("damaged"), error)
            .otherwise(headers["warc-type"])
            .alias("record_type"),
            F.md5(headers["warc-record-id"]).alias("own_key"),
            F.md5(F.coalesce(headers["warc-refers-to"], F.lit(""))).alias("key"),
        )
    )
    responses = entries.filter("record_type = 'response'")
    revisits = entries.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "key"
    )
    metadata = F.struct(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    originals = responses.groupBy("own_key").agg(F.max(metadata)).toDF("key", "content")
    lookup = (
        revisits.groupBy("key")
        .agg(F.count("*").alias("size"))
        .join(originals, "key", "left")
    )
    resolved = lookup_join(revisits, lookup, "key").select(
        "page_id", "record_type", "content.*"
    )
    return (
        responses.drop("own_key", "key")
        .unionByName(resolved, allowMissingColumns=True)
        .withColumn("payload_digest", base32(F.col("payload_digest")))
    )
