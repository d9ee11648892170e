"""A date-partitioned Parquet table with atomic partition overwrites.

Overwriting partitions in place deletes before it renames, so an interrupted upsert could lose
rows. Instead, changed partitions are written to a new directory, and a small manifest then maps
each date to its current directory. Old directories are retained for active readers. Concurrent
writers are not supported.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradewatch.bounded import fetch
from tradewatch.functions.literals import identifier
from tradewatch.sources import storage
from tradewatch.workspace import cached


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its schema, each partition's directory, and the batch that wrote it."""

    number: int
    schema: StructType
    folders: dict[str, str]
    batch_id: int | None


def _first_present_row_value(structs: tuple[str, str], name: str) -> str:
    """Build SQL selecting `name` from the first non-null struct, even if that field is null."""
    column = identifier(name)
    return f"IF({structs[0]} IS NULL, {structs[1]}.{column}, {structs[0]}.{column}) AS {column}"


class DailyTable:
    """A versioned table at `path`, partitioned by `date_column`."""

    def __init__(self, spark: SparkSession, path: str, date_column: str):
        self.spark = spark
        self.path = path
        self.date_column = date_column

    def version(self) -> TableVersion | None:
        """Return the current table version, or None if nothing has been written yet."""
        version_count = storage.find_next_sequence_number(self.spark, self._manifest)
        if not version_count:
            return None
        manifest = json.loads(
            storage.read_text(self.spark, self._manifest(version_count - 1))
        )
        return TableVersion(
            **manifest | {"schema": StructType.fromJson(manifest["schema"])}
        )

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the partitions for the ISO `dates`."""
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        selected_dates = (
            version.folders.keys() if dates is None else version.folders.keys() & dates
        )
        paths = [
            f"{self.path}/{version.folders[date]}/_date={date}"
            for date in sorted(selected_dates)
        ]
        if not paths:
            return self.spark.createDataFrame([], version.schema).limit(0)
        return self.spark.read.schema(version.schema).parquet(*paths)

    def read_dates_of(self, df: DataFrame) -> DataFrame:
        """Read the current partitions for the dates present in `df`."""
        dates = df.selectExpr(f"string({identifier(self.date_column)})").distinct()
        return self.read({date for (date,) in fetch(dates, "dates")})

    def create_if_absent(self, schema: StructType) -> None:
        if self.version() is None:
            self._commit(TableVersion(0, schema, {}, None))

    def replace_dates(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the date partitions present in `df`, rebalancing to avoid small files."""
        previous_version = self.version() or TableVersion(-1, df.schema, {}, None)
        write_dir = storage.generate_unique_name("write")
        output_df = df.selectExpr("*", f"{identifier(self.date_column)} AS _date")
        output_df.hint("rebalance", "_date").write.partitionBy("_date").parquet(
            f"{self.path}/{write_dir}"
        )
        new_partitions = storage.list_glob_matches(
            self.spark, f"{self.path}/{write_dir}/_date=*"
        )
        dirs_by_date = previous_version.folders | {
            name.removeprefix("_date="): write_dir for name in new_partitions
        }
        self._commit(
            TableVersion(previous_version.number + 1, df.schema, dirs_by_date, batch_id)
        )

    def upsert(self, updates: DataFrame, key: str, keep: Collection[str] = ()) -> None:
        """Merge `updates` on `key`, updating matched rows and inserting unmatched ones.

        Matched rows retain their existing values in the `keep` columns. A key's date must not
        change, because only the partitions present in `updates` are read and rewritten.
        """
        if self.version() is None:
            self.replace_dates(updates)
            return
        with cached(updates):
            target_df = self.read_dates_of(updates).selectExpr(
                identifier(key), "struct(*) AS _old"
            )
            source_df = updates.selectExpr(identifier(key), "struct(*) AS _new")
            merge_exprs = [
                _first_present_row_value(
                    ("_old", "_new") if name in keep else ("_new", "_old"), name
                )
                for name in updates.columns
            ]
            self.replace_dates(
                target_df.join(source_df, key, "full").selectExpr(*merge_exprs)
            )

    def superseded_folders(self) -> list[str]:
        """List unreferenced partition directories. List and delete only with no active writer."""
        version = self.version()
        dirs_by_date = {} if version is None else version.folders
        return [
            f"{self.path}/{write_dir}/{name}"
            for write_dir in storage.list_glob_matches(
                self.spark, f"{self.path}/write-*"
            )
            for name in storage.list_glob_matches(
                self.spark, f"{self.path}/{write_dir}/_date=*"
            )
            if dirs_by_date.get(name.removeprefix("_date=")) != write_dir
        ]

    def _manifest(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:012}.json"

    def _commit(self, version: TableVersion) -> None:
        content = json.dumps(vars(version) | {"schema": version.schema.jsonValue()})
        storage.publish_text(self.spark, self._manifest(version.number), content)
