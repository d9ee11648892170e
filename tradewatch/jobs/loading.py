"""Bulk-load Parquet files into SQL tables by column name, skipping bad files and rows."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession

from tradewatch.bounded import broadcast_if_small
from tradewatch.functions.literals import identifier
from tradewatch.operators.columns import aggregate, alias_columns
from tradewatch.sources import catalog, stage
from tradewatch.workspace import materialize, reclaiming

TRADE_TABLE_SCHEMA = (
    "symbol string, price double, volume double, side string, timestamp string"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Counts of loaded and skipped files and rows. Rows in skipped files are not counted."""

    loaded_files: int
    skipped_files: int
    loaded_rows: int
    skipped_rows: int


def create_table(
    files: DataFrame, table: str, warehouse: str | None = None
) -> stage.MergedSchema:
    """Create or replace an empty table with the staged files' schema, if it has any columns."""
    merged_schema = stage.template(stage.read_footers(files))
    if merged_schema.schema.fields:
        catalog.create_or_replace_table(
            files.sparkSession, table, merged_schema.schema, warehouse
        )
    return merged_schema


def load_by_name(
    files: DataFrame, table: str, anything_as_text: bool = False
) -> LoadReport:
    """Append staged files to an existing table in one pass, using the rules of `stage.decode`."""
    load_metrics = Observation()
    target_schema = files.sparkSession.table(table).schema
    decoded = stage.decode(files, target_schema, anything_as_text).observe(
        load_metrics,
        *alias_columns(
            loaded_files="count_if(_load_status != 'unreadable')",
            skipped_files="count_if(_load_status = 'unreadable')",
            loaded_rows="coalesce(sum(_rows_loaded), 0)",
            skipped_rows="coalesce(sum(_rows_skipped), 0)",
        ),
    )
    stage.rows(decoded).write.insertInto(table)
    report = LoadReport(**load_metrics.get)
    log.info("Loaded %s: %s", table, report)
    return report


def stage_view_name(table: str) -> str:
    """Return the name of the view that `load_folder` registers for the source files of `table`."""
    return f"{table.rpartition('.')[2]}_stage"


def _with_spark_read_status(
    footers: DataFrame, source_df: DataFrame, location: str
) -> DataFrame:
    """Add `whole` (Spark read every row) and `_uri` (null if it read none) to each file's footer."""
    # Counting the values of every column forces the reader to decode all pages.
    count_exprs = [f"count({identifier(name)})" for name in source_df.columns]
    read_counts = aggregate(
        source_df, ["_uri"], rows_read=f"greatest({', '.join(count_exprs)})"
    )
    read_counts = read_counts.selectExpr(
        "*",
        f"{stage.relative_path_from_uri(source_df.sparkSession, location, '_uri')} AS file_path",
    )
    return footers.join(read_counts, "file_path", "full").selectExpr(
        "* EXCEPT (rows_read)", "row_count <=> coalesce(rows_read, 0) AS whole"
    )


def _infer_template(footers: DataFrame, location: str) -> stage.MergedSchema:
    merged_schema = stage.template(footers, in_file_order=True)
    if not merged_schema.schema.fields:
        raise FileNotFoundError(f"There is no readable Parquet file below {location}.")
    return merged_schema


def _load(
    spark: SparkSession, location: str, table: str, warehouse: str | None
) -> LoadReport:
    footers = materialize(
        stage.read_footers(stage.list_data_files(spark, location), verify=False)
    )
    merged_schema = _infer_template(footers, location)
    source_df = catalog.read_location(
        spark, location, merged_schema.usual, merged_schema.path_columns
    )
    scan_metrics = Observation()
    write_metrics = Observation()
    metric_exprs = alias_columns(
        whole="count_if(whole)",
        others="count_if(NOT whole)",
        rows="sum(IF(whole, row_count, 0))",
    )
    files = materialize(
        _with_spark_read_status(footers, source_df, location).observe(
            scan_metrics, *metric_exprs
        )
    )
    fallback_files = files.filter("NOT whole AND location IS NOT NULL")
    fallback_files = fallback_files.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    if scan_metrics.get["others"]:
        verified_footers = (
            files.filter("whole")
            .select(footers.columns)
            .union(stage.read_footers(fallback_files))
        )
        merged_schema = _infer_template(verified_footers, location)
        partially_read_uris = broadcast_if_small(
            files.filter("NOT whole AND _uri IS NOT NULL").select("_uri")
        )
        source_df = source_df.join(partially_read_uris, "_uri", "left_anti")

    catalog.create_or_replace_table(spark, table, merged_schema.schema, warehouse)
    view = stage_view_name(table)
    catalog.register_location(
        spark, view, location, merged_schema.usual, merged_schema.path_columns
    )
    typed_df = source_df.select(
        [source_df[identifier(f.name)].cast(f.dataType) for f in merged_schema.schema]
    )
    typed_df.observe(write_metrics, *alias_columns(rows="count(*)")).write.insertInto(
        table
    )
    if write_metrics.get["rows"] != scan_metrics.get["rows"]:
        raise OSError(
            f"Files below {location} changed or failed while {table} was loaded."
        )
    fallback_report = LoadReport(0, 0, 0, 0)
    if scan_metrics.get["others"]:
        fallback_report = load_by_name(fallback_files, table, anything_as_text=True)
    return replace(
        fallback_report,
        loaded_files=scan_metrics.get["whole"] + fallback_report.loaded_files,
        loaded_rows=scan_metrics.get["rows"] + fallback_report.loaded_rows,
    )


def load_folder(
    spark: SparkSession, location: str, table: str, warehouse: str | None = None
) -> LoadReport:
    """Replace `table` with the Parquet files under `location`, using their merged schema.

    The schema includes partition columns from `key=value` directories. Spark's native reader first
    checks each file's row count against its footer, then loads the fully readable files. Only
    files that are corrupt or have an unusual type fall back to being read individually.
    """
    with reclaiming(spark):
        report = _load(spark, location, table, warehouse)
    log.info("Loaded %s from %s: %s", table, location, report)
    return report
