"""Helpers for running the operators' Arrow and NumPy code on the executors.

Callbacks take Arrow data and yield dicts of columns, which are cast to the declared schema here.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradewatch.functions.literals import identifier
from tradewatch.llm.arrays import balanced_slices, numbers, run_offsets, to_contiguous

BATCH_BYTES = 2 * 1024 * 1024
TRANSFER_BYTES = 4_000_000

_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]
Columns = dict[str, object]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = []
    for field in schema:
        values = to_contiguous(columns[field.name])
        is_arrow = isinstance(values, pa.Array)
        arrays.append(
            values.cast(field.type) if is_arrow else pa.array(values, field.type)
        )
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(
        F.coalesce(F.col(col_name).cast("string"), F.lit(""))
    ).alias(col_name)


def broadcast_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], data
) -> Callable[[], T]:
    """Broadcast `data` of bounded size and return a getter that caches `factory(data)` per worker."""
    broadcast_var = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> T:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_create


@contextmanager
def small_transfers(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batch size, since both the JVM and Python hold each batch in memory."""
    previous_value = spark.conf.get(_TRANSFER_SETTING)
    spark.conf.set(_TRANSFER_SETTING, TRANSFER_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_TRANSFER_SETTING, previous_value)


def _text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of similar byte size. Workers are reused, so release unused memory after each."""
    for row_slice in balanced_slices(numbers(pc.binary_length(texts)), max_bytes):
        yield row_slice
        pa.default_memory_pool().release_unused()


def split_text_batches(
    batches: Batches, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` so that each contains at most roughly `max_bytes` of `text`."""
    for batch in batches:
        for row_slice in _text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def with_text_metrics(
    docs_df: DataFrame, metrics_func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that `metrics_func` computes from `text`, replacing any with the same names.

    `metrics_func` receives texts cleaned by `sanitize_text`, in batches of similar byte size.
    """
    arrow_schema = _arrow_schema(schema)

    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in _text_slices(texts, BATCH_BYTES):
                yield _to_record_batch(
                    metrics_func(texts[row_slice]), arrow_schema
                ).to_struct_array()

    passthrough_cols = map(identifier, docs_df.drop(*arrow_schema.names).columns)
    return docs_df.select(
        *passthrough_cols,
        F.inline(F.array(F.arrow_udf(compute_metrics, schema)(sanitize_text()))),
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    arrow_schema = _arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _iter_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    buffer, current_key = [], None
    for batch in batches:
        key_columns = [numbers(batch[key]) for key in keys]
        for start, stop in pairwise(run_offsets(*key_columns).tolist()):
            key = [column[start] for column in key_columns]
            if buffer and key != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[start:stop])
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by the integer `keys` and apply `func` to each group. The caller must bound group size.

    Unlike `applyInArrow`, this sends many small groups to and from Python in one batch.
    """
    arrow_schema = _arrow_schema(schema)

    def process_groups(batches: Batches) -> Batches:
        results, buffered_bytes = [], 0
        for group in _iter_groups(batches, keys):
            for columns in func(group):
                results.append(_to_record_batch(columns, arrow_schema))
                buffered_bytes += results[-1].get_total_buffer_size()
                if buffered_bytes >= BATCH_BYTES or len(results) >= 1024:
                    yield pa.concat_batches(results)
                    results, buffered_bytes = [], 0
        if results:
            yield pa.concat_batches(results)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_groups, schema)
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Cogroup by `keys` and apply `func` to each cogroup. The caller must bound cogroup size."""
    arrow_schema = _arrow_schema(schema)

    def process_cogroup(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        batches = [
            _to_record_batch(columns, arrow_schema)
            for columns in func(left_rows, right_rows)
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same table.
    right_df = right_df.toDF(*right_df.columns)
    return (
        left_df.groupBy(*keys)
        .cogroup(right_df.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )
