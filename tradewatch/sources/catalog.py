"""Spark catalog helpers for creating tables and registering views over Parquet directories."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradewatch.functions.literals import identifier, text
from tradewatch.sources import stage, storage
from tradewatch.sources.file_tasks import NULL_PARTITION
from tradewatch.workspace import generate_run_subdir_path


def read_location(
    spark: SparkSession,
    location: str,
    schema: StructType,
    partition_columns: Sequence[str] = (),
) -> DataFrame:
    """Recursively read the Parquet files under `location`, skipping corrupt files.

    Each row includes the `_uri` of its source file. `partition_columns` are populated from
    Hive-style `key=value` directories at any depth in the file's path.
    """
    reader = spark.read.options(
        ignoreCorruptFiles=True, recursiveFileLookup=True
    ).schema(schema)
    columns = {name: identifier(name) for name in schema.names}
    for name in partition_columns:
        pattern = text(f"(?i)(?:^|/){re.escape(name)}=(?!{NULL_PARTITION}/)([^/]+)/")
        raw_value = f"nullif(regexp_extract({stage.relative_path_from_uri(spark, location)}, {pattern}), '')"
        decoded_value = (
            f"coalesce(try_url_decode(replace({raw_value}, '+', '%2B')), {raw_value})"
        )
        typed_value = (
            f"try_cast({decoded_value} AS {schema[name].dataType.simpleString()})"
        )
        columns[name] = f"coalesce({columns[name]}, {typed_value}) AS {columns[name]}"
    return reader.parquet(location).selectExpr(
        *columns.values(), "_metadata.file_path AS _uri"
    )


def register_location(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType | None = None,
    partition_columns: Sequence[str] = (),
) -> None:
    """Register a Parquet directory as the temporary view `name`, skipping unreadable files."""
    if schema is None:
        template = stage.template(
            stage.read_footers(stage.list_data_files(spark, location), False), True
        )
        schema = template.usual
        partition_columns = template.path_columns
    read_location(spark, location, schema, partition_columns).drop(
        "_uri"
    ).createOrReplaceTempView(name)


def create_or_replace_table(
    spark: SparkSession, name: str, schema: StructType, warehouse: str | None = None
) -> None:
    """Create or replace `name` as an empty Parquet table in a new directory.

    The directory is created under `warehouse` if given, otherwise in the shared workspace. The
    table is external, so replacing it leaves the old files in place for active readers.
    """
    table_dir = storage.generate_unique_name("table")
    path = (
        f"{warehouse}/{table_dir}"
        if warehouse
        else generate_run_subdir_path(spark, "table")
    )
    storage.create_directory(spark, path)
    quoted_name = ".".join(map(identifier, name.split(".")))
    spark.sql(f"DROP TABLE IF EXISTS {quoted_name}")
    spark.catalog.createTable(
        quoted_name, storage.qualify_path(spark, path), "parquet", schema
    )
