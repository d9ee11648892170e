"""Assign global row numbers without moving all rows to a single partition."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from tradewatch.bounded import fetch
from tradewatch.functions.literals import nested_literal, identifier
from tradewatch.operators.columns import aggregate
from tradewatch.workspace import checkpoint


def _with_partition_row_ids(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "spark_partition_id() AS _range", "monotonically_increasing_id() AS _row"
    )


def _repartition_by_fixed_ranges(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition `df` by `order_by` in one shuffle shared by all queries on the result.

    A DataFrame resamples range boundaries for each query. Its RDD keeps them fixed, even when lost
    shuffle files are recomputed. Using the JVM RDD avoids serializing rows through Python.
    """
    spark = df.sparkSession
    jdf = df.repartitionByRange(*order_by)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def with_global_row_number(
    df: DataFrame,
    output_column: str,
    *order_by: Column | str,
    keep: Callable[[DataFrame], DataFrame] | None = checkpoint,
) -> DataFrame:
    """Sort `df` by `order_by` and prepend a 1-based row number as `output_column`.

    A global `row_number` would run in one task. Instead the rows are range-partitioned and sorted,
    and each partition's row numbers are offset by the sizes of the preceding partitions. Ties share
    a partition, so `order_by` should end in a unique key. The sorted rows are checkpointed because
    a second sort might sample different range boundaries. A different `keep` function gives the
    same row numbers, but may not preserve row order.

    With `keep=None` nothing is materialized: partitions are counted unsorted and sorted on read.
    Use this when the result is read once and `df` cannot change in the meantime.
    """
    if keep is None:
        partitioned = _repartition_by_fixed_ranges(df, *order_by)
        indexed = _with_partition_row_ids(partitioned)
        ordered = _with_partition_row_ids(partitioned.sortWithinPartitions(*order_by))
    else:
        indexed = ordered = keep(_with_partition_row_ids(df.orderBy(*order_by)))
    partition_stats = aggregate(
        indexed, ["_range"], first_row="min(_row)", size="count(*)"
    )
    partitions = sorted(fetch(partition_stats, "sorted ranges"))
    offsets = [0] * (partitions[-1][0] + 1 if partitions else 1)
    next_row_number = 1
    for partition_id, first_row, size in partitions:
        offsets[partition_id] = next_row_number - first_row
        next_row_number += size
    return ordered.selectExpr(
        f"_row + {nested_literal(offsets, 'array<bigint>')}[_range] AS {identifier(output_column)}",
        "* EXCEPT (_range, _row)",
    )
