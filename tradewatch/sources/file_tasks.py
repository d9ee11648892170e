"""Executor-side file listing and Parquet reading for cases Spark's built-in readers cannot handle.

Spark's Parquet reader requires one schema for all files and does not report which files it
skipped, and its listings omit empty and underscore-prefixed files. These functions run inside
`mapInArrow`. They are pickled by value for the executors, so they import nothing from this package.
"""

import os
import re
import sys
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import date
from itertools import batched
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import types
from pyspark.sql.pandas.types import from_arrow_type

ROWS_PER_BATCH = 65_536
ENTRIES_PER_PAGE = 4096
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
OUTCOME_FIELDS = ("_file_path", "_load_status", "_rows_loaded", "_rows_skipped")

_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_INTEGER_PATTERN = r"^[+-]?\d{1,19}$"
_UNSIGNED_TO_SIGNED_TYPES = {
    8: pa.int16(),
    16: pa.int32(),
    32: pa.int64(),
    64: pa.decimal128(20, 0),
}
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

Batches = Iterable[pa.RecordBatch]

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Spark location."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )


def _list_entries(
    filesystem: fs.FileSystem, path: str, recursive: bool
) -> Iterator[fs.FileInfo]:
    """Yield a directory's entries. Local listings are lazy; Arrow lists remote ones eagerly."""
    if isinstance(filesystem, fs.LocalFileSystem):
        children = (filesystem.get_file_info(entry.path) for entry in os.scandir(path))
    else:
        children = filesystem.get_file_info(fs.FileSelector(path))
    for child in children:
        yield child
        if recursive and child.type == fs.FileType.Directory:
            yield from _list_entries(filesystem, child.path, recursive)


def list_entries(
    entries: Batches, schema: pa.Schema, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each directory entry with a paginated listing of its files and subdirectories."""
    for batch in entries:
        yield batch.filter(pc.invert(batch["is_folder"])).cast(schema)
        for directory in batch.filter(batch["is_folder"]).to_pylist():
            filesystem, path = resolve_filesystem(directory["location"].rstrip("/"))
            for page in batched(
                _list_entries(filesystem, path, recursive), ENTRIES_PER_PAGE
            ):
                names = [info.path.removeprefix(path) for info in page]
                columns = {
                    "file_path": [
                        (directory["file_path"] + name).lstrip("/") for name in names
                    ],
                    "location": [
                        directory["location"].rstrip("/") + name for name in names
                    ],
                    "size_bytes": [info.size for info in page],
                    "modified_at": [
                        info.mtime_ns and info.mtime_ns // 1000 for info in page
                    ],
                    "is_folder": [not info.is_file for info in page],
                }
                yield pa.RecordBatch.from_pydict(columns, schema)


def _is_corruption_error(error: Exception) -> bool:
    """Return whether `error` indicates a corrupt file. Disk or network errors must fail the task."""
    if isinstance(error, MemoryError):
        return False
    if not isinstance(error, OSError):
        return True
    keywords = (
        "thrift",
        "corrupt",
        "decompress",
        "page",
        "unexpected end",
        "invalid",
        "parquet ",
    )
    return error.errno is None and any(
        keyword in str(error).lower() for keyword in keywords
    )


def _open_parquet(file: dict) -> pq.ParquetFile:
    """Open a staged Parquet file, rejecting duplicate column names (case-insensitive)."""
    if "file_bytes" in file:
        source = pa.BufferReader(file["file_bytes"])
    else:
        filesystem, path = resolve_filesystem(file["location"])
        source = filesystem.open_input_file(path)
    parquet = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
    names = [name.lower() for name in parquet.schema_arrow.names]
    if len(set(names)) < len(names):
        raise pa.ArrowInvalid("Two column names are equal ignoring case.")
    return parquet


def _spark_type(kind: pa.DataType, prefer_ntz: bool) -> types.DataType:
    """Return the type that Spark uses to read a Parquet column of the given Arrow type."""
    if isinstance(kind, pa.BaseExtensionType):
        return _spark_type(kind.storage_type, prefer_ntz)
    if pa.types.is_dictionary(kind):
        return _spark_type(kind.value_type, prefer_ntz)
    if pa.types.is_map(kind):
        return types.MapType(
            *(_spark_type(t, prefer_ntz) for t in (kind.key_type, kind.item_type))
        )
    if pa.types.is_struct(kind):
        fields = [
            types.StructField(f.name, _spark_type(f.type, prefer_ntz)) for f in kind
        ]
        return types.StructType(fields)
    if pa.types.is_nested(kind):
        return types.ArrayType(_spark_type(kind.value_type, prefer_ntz))
    if pa.types.is_unsigned_integer(kind):
        return from_arrow_type(_UNSIGNED_TO_SIGNED_TYPES[kind.bit_width])
    try:
        return (
            types.StringType()
            if pa.types.is_null(kind)
            else from_arrow_type(kind, prefer_ntz)
        )
    except TypeError:
        return types.StringType() if _is_string_type(kind) else types.BinaryType()


def _partition_value(raw_value: str) -> pa.Scalar:
    """Parse a partition value as a canonical integer or ISO date, falling back to a string."""
    with suppress(ValueError):
        if re.fullmatch(r"0|-?[1-9][0-9]{0,17}", raw_value):
            return pa.scalar(int(raw_value))
        if date.fromisoformat(raw_value).isoformat() == raw_value:
            return pa.scalar(date.fromisoformat(raw_value))
    return pa.scalar(raw_value)


def _partition_columns(file: dict, data_columns: list[str]) -> dict[str, pa.Scalar]:
    """Parse `key=value` partitions from a listed file's path, skipping any in `data_columns`."""
    directories = file["file_path"].split("/")[:-1] if "location" in file else []
    existing_names = {name.lower() for name in data_columns}
    columns = {}
    for key, _, value in (directory.partition("=") for directory in directories):
        if (
            key
            and value not in ("", NULL_PARTITION)
            and key.lower() not in existing_names
        ):
            columns.setdefault(key.lower(), _partition_value(unquote(value)))
    return columns


def _describe_columns(file: dict, parquet: pq.ParquetFile) -> list[dict]:
    prefer_ntz = all(column.physical_type != "INT96" for column in parquet.schema)
    partition_values = _partition_columns(file, parquet.schema_arrow.names)
    fields = [
        *parquet.schema_arrow,
        *(pa.field(key, value.type) for key, value in partition_values.items()),
    ]
    return [
        {
            "name": field.name,
            "type": (spark_type := _spark_type(field.type, prefer_ntz))
            .simpleString()
            .lower(),
            "type_json": spark_type.json(),
            "in_path": field.name in partition_values,
        }
        for field in fields
    ]


def _checked_batches(parquet: pq.ParquetFile) -> Iterator[pa.RecordBatch]:
    """Yield validated record batches. The file is readable if and only if iteration completes."""
    for batch in parquet.iter_batches(ROWS_PER_BATCH, use_threads=False):
        batch.validate(full=True)
        yield batch


def read_footers(
    files: Batches, schema: pa.Schema, verify: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each file's row count and column metadata; both are null for unreadable files."""
    for batch in files:
        footers = []
        for file in batch.to_pylist():
            footer = {"file_path": file["file_path"], "location": file.get("location")}
            try:
                parquet = _open_parquet(file)
                footer_row_count = parquet.metadata.num_rows
                row_count = (
                    sum(map(len, _checked_batches(parquet)))
                    if verify
                    else footer_row_count
                )
                footer |= {
                    "row_count": row_count,
                    "columns": _describe_columns(file, parquet),
                }
            except (pa.ArrowException, OSError, UnicodeError) as error:
                if not _is_corruption_error(error):
                    raise
            footers.append(footer)
        yield pa.RecordBatch.from_pylist(footers, schema)


def _is_string_type(kind: pa.DataType) -> bool:
    return kind in (pa.string(), pa.large_string(), pa.string_view())


def _is_numeric_type(kind: pa.DataType) -> bool:
    return (
        pa.types.is_integer(kind)
        or pa.types.is_floating(kind)
        or pa.types.is_decimal(kind)
    )


def _null_unless_matching(values: pa.Array, pattern: str) -> pa.Array:
    trimmed = pc.utf8_trim(values.cast(pa.string()), " ")
    return pc.if_else(pc.match_substring_regex(trimmed, pattern), trimmed, None)


def _try_cast(
    values: pa.Array, target: pa.DataType, anything_as_text: bool
) -> pa.Array:
    """Cast `values` to the `target` type, returning null for values that cannot be cast."""
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    source = values.type
    if source == target:
        return values
    if pa.types.is_floating(target) and _is_numeric_type(source):
        lossless_values = (
            values.cast(pa.string()) if pa.types.is_decimal(source) else values
        )
        return lossless_values.cast(target, safe=False)
    if pa.types.is_floating(target) and _is_string_type(source):
        numbers = _null_unless_matching(values, _NUMBER_PATTERN).cast(target)
        return pc.if_else(pc.is_finite(numbers), numbers, None)
    if pa.types.is_integer(target) and (
        _is_numeric_type(source) or _is_string_type(source)
    ):
        integers = _null_unless_matching(values, _INTEGER_PATTERN).cast(
            pa.decimal128(19, 0)
        )
        narrowed = integers.cast(target, safe=False)
        return pc.if_else(
            pc.equal(narrowed.cast(integers.type), integers), narrowed, None
        )
    can_cast_to_string = not (
        pa.types.is_nested(source) or _spark_type(source, False) == types.BinaryType()
    )
    if _spark_type(source, False) == _spark_type(target, False) or (
        anything_as_text and can_cast_to_string and _is_string_type(target)
    ):
        return values.cast(target, safe=False)
    return pa.nulls(len(values), target)


def _align_to_schema(
    batch: pa.RecordBatch, schema: pa.Schema, anything_as_text: bool
) -> pa.RecordBatch:
    """Align `batch` to `schema` by column name, dropping rows in which any cast fails."""
    source_columns = {
        name.lower(): column for name, column in zip(batch.schema.names, batch.columns)
    }
    columns, invalid_mask = [], None
    for field in schema:
        source = (
            None
            if field.name in OUTCOME_FIELDS
            else source_columns.get(field.name.lower())
        )
        if source is None:
            columns.append(pa.nulls(batch.num_rows, field.type))
            continue
        columns.append(_try_cast(source, field.type, anything_as_text))
        if columns[-1].null_count > source.null_count:
            cast_failed = pc.and_(source.is_valid(), columns[-1].is_null())
            invalid_mask = (
                cast_failed
                if invalid_mask is None
                else pc.or_(invalid_mask, cast_failed)
            )
    aligned = pa.RecordBatch.from_arrays(columns, schema=schema)
    return aligned if invalid_mask is None else aligned.filter(pc.invert(invalid_mask))


def _verified_batches(file: dict) -> Batches | None:
    """Validate the entire file and return its record batches, or None if it is corrupt.

    Large files are read twice rather than buffered in memory.
    """
    try:
        parquet = _open_parquet(file)
        is_small = parquet.metadata.num_rows <= ROWS_PER_BATCH
        buffered_batches = []
        for batch in _checked_batches(parquet):
            if is_small:
                buffered_batches.append(batch)
        return (
            buffered_batches
            if is_small
            else parquet.iter_batches(ROWS_PER_BATCH, use_threads=False)
        )
    except (pa.ArrowException, OSError, UnicodeError) as error:
        if not _is_corruption_error(error):
            raise
        return None


def read_rows(
    files: Batches, schema: pa.Schema, anything_as_text: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each file's valid rows, plus one status row per file populating `OUTCOME_FIELDS`."""
    for batch in files:
        outcomes = []
        for file in batch.to_pylist():
            data_batches = _verified_batches(file)
            rows_loaded = rows_skipped = 0
            for data_batch in data_batches or ():
                for key, value in _partition_columns(
                    file, data_batch.schema.names
                ).items():
                    data_batch = data_batch.append_column(
                        key, pa.repeat(value, data_batch.num_rows)
                    )
                aligned = _align_to_schema(data_batch, schema, anything_as_text)
                rows_loaded += aligned.num_rows
                rows_skipped += data_batch.num_rows - aligned.num_rows
                yield aligned
            status = (
                "unreadable"
                if data_batches is None
                else "incomplete" if rows_skipped else "loaded"
            )
            outcomes.append(
                dict(
                    zip(
                        OUTCOME_FIELDS,
                        (file["file_path"], status, rows_loaded, rows_skipped),
                    )
                )
            )
        yield pa.RecordBatch.from_pylist(outcomes, schema)
