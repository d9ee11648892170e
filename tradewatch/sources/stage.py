"""List, inspect and load staged Parquet exports, which may have schema drift or be corrupt.

A stage is a DataFrame with one row per file. It has `file_path` and `modified_at`, plus either the
content as `file_bytes` or, as returned by `list_folder`, the file's `location` and `size_bytes`.
"""

import json
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradewatch.bounded import fetch
from tradewatch.functions.literals import identifier, text
from tradewatch.operators.columns import aggregate
from tradewatch.sources import file_tasks, limits, storage

_ENTRY_SCHEMA = "file_path string, location string, size_bytes bigint, modified_at timestamp, is_folder boolean"
_FOOTER_SCHEMA = (
    "file_path string, location string, row_count bigint,"
    " columns array<struct<name: string, type: string, type_json: string, in_path: boolean>>"
)
_OUTCOME_TYPES = ("string", "string", "long", "long")
_NUMERIC_TYPE = re.compile(r"tinyint|smallint|int|bigint|float|double|decimal\(.*")
_HIDDEN_PATH = r"(^|/)(\.|_[^/=]*(/|$))"


def _map_in_arrow(
    rows: DataFrame, func, schema: StructType | str, **options
) -> DataFrame:
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return rows.mapInArrow(
        partial(func, schema=to_arrow_schema(schema), **options), schema
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list `folder` as a stage, including empty files and files that Spark hides.

    Subdirectories are listed in parallel, and the result is repartitioned for downstream tasks.
    """
    if not storage.exists(spark, folder) or storage.is_file(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    entries = spark.range(1, numPartitions=1).selectExpr(
        "'' AS file_path",
        f"{text(storage.qualify_path(spark, folder))} AS location",
        "0L AS size_bytes",
        "timestamp(NULL) AS modified_at",
        "true AS is_folder",
    )
    for recursive in (False, True):
        entries = _map_in_arrow(
            entries, file_tasks.list_entries, _ENTRY_SCHEMA, recursive=recursive
        )
        entries = entries.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    return entries.where("NOT is_folder").drop("is_folder")


def _relative_path(spark: SparkSession, folder: str) -> str:
    """Return a SQL expression for the `binaryFile` source's `path`, relative to `folder`."""
    return (
        f"substring(path, {len(storage.qualify_path(spark, folder).rstrip('/')) + 2})"
    )


def relative_path_from_uri(
    spark: SparkSession, folder: str, uri: str = "_metadata.file_path"
) -> str:
    """Return a SQL expression that decodes a row's file URI to a path relative to `folder`."""
    path_expr = f"url_decode(replace({uri}, '+', '%2B'))"
    return f"replace({path_expr}, {text(storage.qualify_path(spark, folder).rstrip('/') + '/')}, '')"


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files like `list_folder`, excluding markers, checksums and uncommitted output.

    For streaming output, only the metadata log separates committed files from failed batches' files.
    """
    if not storage.is_stream_output(spark, folder):
        return list_folder(spark, folder).where(
            f"NOT file_path RLIKE {text(_HIDDEN_PATH)}"
        )
    return spark.read.load(folder, "binaryFile").selectExpr(
        f"{_relative_path(spark, folder)} AS file_path",
        "path AS location",
        "length AS size_bytes",
        "modificationTime AS modified_at",
    )


def stream_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files under `folder` as they arrive. Spark skips empty and hidden files."""
    reader = limits.file_stream(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return reader.load(folder, "binaryFile", schema).selectExpr(
        f"{_relative_path(spark, folder)} AS file_path",
        "modificationTime AS modified_at",
        "content AS file_bytes",
    )


def select_file_metadata(files: DataFrame) -> DataFrame:
    """Select the path, size and modification time of each file."""
    size_expr = (
        "bigint(length(file_bytes))" if "file_bytes" in files.columns else "size_bytes"
    )
    return files.selectExpr("file_path", f"{size_expr} AS size_bytes", "modified_at")


def _select_file_sources(files: DataFrame) -> DataFrame:
    return files.select(
        "file_path", "file_bytes" if "file_bytes" in files.columns else "location"
    )


def read_footers(files: DataFrame, verify: bool = True) -> DataFrame:
    """Return the `row_count` and `columns` of each file, or nulls if it is unreadable.

    A file is unreadable if any part of it is invalid Parquet or it has duplicate column names,
    ignoring case; `decode` uses the same rules. Without `verify`, only the footer is read. For a
    directory listing, `key=value` partition directories in a file's path count as columns.
    """
    return _map_in_arrow(
        _select_file_sources(files),
        file_tasks.read_footers,
        _FOOTER_SCHEMA,
        verify=verify,
    )


def describe_columns(file_footers: DataFrame) -> DataFrame:
    """Return the file count, spellings and minimum position per lower-case column name and type."""
    columns = file_footers.selectExpr("posexplode(columns) AS (position, column)")
    return aggregate(
        columns,
        ["lower(column.name) AS column_name", "column.type AS column_type"],
        files="count(*)",
        spellings="sort_array(collect_set(column.name))",
        first_position="min(position)",
    )


@dataclass(frozen=True)
class MergedSchema:
    """The merged schema of a stage's readable files, with readable and skipped file counts.

    `usual` has the same columns, each with its most common type by row count. `path_columns` lists
    the partition columns found in `key=value` directories.
    """

    schema: StructType
    usual: StructType
    path_columns: tuple[str, ...]
    readable_files: int
    skipped_files: int


def _schema_of(types: dict[str, object]) -> StructType:
    fields = [
        {"name": n, "type": t, "nullable": True, "metadata": {}}
        for n, t in types.items()
    ]
    return StructType.fromJson({"fields": fields})


def template(file_footers: DataFrame, in_file_order: bool = False) -> MergedSchema:
    """Merge the file schemas by lower-case column name, sorted by name unless `in_file_order`.

    Conflicting types widen to double if all are numeric, and to string otherwise.
    """
    # Prepend a null sentinel per file so that files are counted in the same aggregation.
    columns = file_footers.selectExpr(
        "row_count",
        "posexplode(concat(array(NULL), coalesce(columns, array()))) AS (place, column)",
    )
    column_stats = aggregate(
        columns,
        ["lower(column.name) AS name", "column.type AS type"],
        place="min(place)",
        type_json="min(column.type_json)",
        in_path="any(column.in_path)",
        readable="count(row_count)",
        skipped="count_if(row_count IS NULL)",
        row_count="coalesce(sum(row_count), 0)",
    )
    type_variants = defaultdict(list)
    for row in fetch(column_stats, "column names and types"):
        type_variants[row.name].append(row)
    [file_counts] = type_variants.pop(None, [Row(readable=0, skipped=0)])
    widened_types, dominant_types = {}, {}
    for name in sorted(
        type_variants,
        key=lambda n: (in_file_order and min(v.place for v in type_variants[n]), n),
    ):
        most_common = max(type_variants[name], key=lambda v: (v.row_count, v.type))
        widened_types[name] = dominant_types[name] = json.loads(most_common.type_json)
        if len(type_variants[name]) > 1:
            is_numeric = all(
                _NUMERIC_TYPE.fullmatch(v.type) for v in type_variants[name]
            )
            widened_types[name] = "double" if is_numeric else "string"
            if not _NUMERIC_TYPE.fullmatch(most_common.type):
                dominant_types[name] = widened_types[name]
    partition_columns = tuple(
        name for name in widened_types if any(v.in_path for v in type_variants[name])
    )
    return MergedSchema(
        *map(_schema_of, (widened_types, dominant_types)),
        partition_columns,
        file_counts.readable,
        file_counts.skipped,
    )


def decode(
    files: DataFrame, target: StructType, anything_as_text: bool = False
) -> DataFrame:
    """Read each file once into the `target` schema.

    Columns match by name, ignoring case and order. Missing columns are null and extra ones are
    dropped. Numeric columns accept any number or numeric string. String columns accept strings, or
    any scalar with `anything_as_text`. A failed cast skips the row, not the whole file.

    Split the result with `rows` and `get_load_outcomes`.
    """
    schema = StructType(list(target.toNullable()))
    for name, data_type in zip(file_tasks.OUTCOME_FIELDS, _OUTCOME_TYPES):
        schema.add(name, data_type)
    return _map_in_arrow(
        _select_file_sources(files),
        file_tasks.read_rows,
        schema,
        anything_as_text=anything_as_text,
    )


def rows(decoded: DataFrame) -> DataFrame:
    """Return the loadable data rows from the output of `decode`."""
    return decoded.where("_load_status IS NULL").drop(*file_tasks.OUTCOME_FIELDS)


def get_load_outcomes(decoded: DataFrame) -> DataFrame:
    """Return each decoded file's `load_status` (loaded, incomplete or unreadable) and row counts."""
    return decoded.where("_load_status IS NOT NULL").selectExpr(
        *(
            f"{name} AS {identifier(name.lstrip('_'))}"
            for name in file_tasks.OUTCOME_FIELDS
        )
    )
