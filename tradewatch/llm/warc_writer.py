"""Write web pages as WARC 1.1 archives (ISO 28500) with deduplicated payloads.

Records are built with column expressions. Uncompressed archives use Spark's text writer, whose
commit protocol excludes output from failed tasks. Gzipped archives need one gzip member per record,
which no Spark writer supports, so each task writes a temporary file and renames it on completion.
"""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.joins import copies, prepare_join_side
from tradewatch.llm.tasks import Batches, Columns, map_batches, small_transfers
from tradewatch.sources import storage
from tradewatch.sources.file_tasks import resolve_filesystem
from tradewatch.workspace import materialize

GZIP_LEVEL = 6

# Constants defined by the WARC standard and RFC 4648.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_RADIX_32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_LINE_END = "\r\n"


def base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to WARC's Base32 form. Every 10 hex digits map to 8 characters."""
    chunks = [
        F.conv(F.substring(sha1_hex, start, 10), 16, 32) for start in (1, 11, 21, 31)
    ]
    digits = F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))
    return F.translate(digits, _RADIX_32_DIGITS, BASE32_ALPHABET)


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can derive it from the original's page id."""
    digest = F.md5(F.concat_ws(":", "digest", page_id_col))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri() -> Column:
    uri = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def _header_block(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header block terminated by a blank line, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(_LINE_END, F.lit(first_line), *lines, F.lit(_LINE_END))


def _serialize_record(captured_at: datetime) -> Column:
    is_revisit = F.col("original").isNotNull()
    http_head = _header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.octet_length("payload"),
        },
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("id"),
        "WARC-Date": captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": _target_uri(),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32(F.col("digest"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "Page-ID": F.col("id"),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": F.octet_length(http_head) + F.octet_length(body),
    }
    return F.concat(_header_block("WARC/1.1", fields), http_head, body)


def _gzip_partition(batches: Batches, folder: str) -> Iterator[Columns]:
    """Write a partition to one gzipped file. Task retries reuse its name to avoid duplicates."""
    records = (record for batch in batches for record in batch["record"].to_pylist())
    if (first := next(records, None)) is None:
        return
    task, (fs, path) = TaskContext.get(), resolve_filesystem(folder)
    filename = f"part-{task.partitionId():05d}.warc.gz"
    temp_path = f"{path}/_attempt-{task.taskAttemptId()}"
    with fs.open_output_stream(temp_path, compression=None, buffer_size=2**20) as file:
        for record in chain([first], records):
            file.write(gzip.compress(record, GZIP_LEVEL, mtime=0))
    fs.move(temp_path, f"{path}/{filename}")
    yield {"file": [filename]}


def _write_gzipped(records: DataFrame, folder: str) -> None:
    spark = records.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists.")
    storage.create_directory(spark, folder)
    folder = storage.qualify_path(spark, folder)
    encoded = records.select(
        F.concat("record", F.lit(2 * _LINE_END)).cast("binary").alias("record")
    )
    with small_transfers(spark):
        files = map_batches(
            encoded, lambda batches: _gzip_partition(batches, folder), "file string"
        )
        files.write.format("noop").mode("append").save()
    storage.publish_text(spark, f"{folder}/_SUCCESS", "")


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    gzipped: bool = False,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new `folder`.

    The payload is the UTF-8 HTML, and the `Page-ID` header holds the id. Identical payloads of at
    least `min_revisit_bytes` are deduplicated by digest alone: the page with the highest id becomes
    a response, and the others become revisits that reference it. Records are timestamped with
    `captured_at` (default: now). If `gzipped`, each record is compressed separately, as is standard
    for `.warc.gz`, so files stay splittable; PyArrow then needs access to the output storage.

    Null HTML becomes an empty payload. A null or empty URL becomes `about:blank`. Whitespace in
    URLs is percent-encoded, and URLs are never truncated. A page with a null id is always a
    response. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    captures = pages.select(
        F.col("page_id").cast("long").alias("id"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    eligible = captures.filter(
        f"id IS NOT NULL AND octet_length(payload) >= {min_revisit_bytes}"
    )
    revisits = copies(materialize(eligible.select("id", "digest")), F.max)
    revisits = prepare_join_side(
        revisits.filter("id != original").drop("size").distinct()
    )
    records = captures.join(revisits, ["id", "digest"], "left")
    records = records.select(
        _serialize_record(captured_at or datetime.now(UTC)).alias("record")
    )
    if gzipped:
        _write_gzipped(records, folder)
    else:
        records.write.text(folder, compression="none", lineSep=2 * _LINE_END)
