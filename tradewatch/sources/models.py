"""Model storage: a Parquet table with one row per model.

Cluster centres depend on their label order and scaling, and flagging needs a threshold, so these
are stored in the same row. Each save appends a single file, so a concurrent stream sees either the
old models or the new ones. A row's `replaces_below` marks all lower ids as superseded.
"""

import time
from collections.abc import Sequence
from dataclasses import asdict, replace

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tradewatch.bounded import fetch
from tradewatch.model import FeatureSpace, Model
from tradewatch.sources import storage
from tradewatch.sources.sinks import require_replaceable

MAX_MODELS = 10_000

_MODEL_SCHEMA = pa.schema(
    {
        "model_id": pa.int64(),
        "saved_at": pa.timestamp("us", "UTC"),
        "side_labels": pa.list_(pa.string()),
        "symbol_labels": pa.list_(pa.string()),
        "centers": pa.list_(pa.list_(pa.float64())),
        "threshold": pa.float64(),
        "means": pa.list_(pa.float64()),
        "deviations": pa.list_(pa.float64()),
        "symbol": pa.string(),
        "replaces_below": pa.int64(),
    }
)


def _read_model_rows(spark: SparkSession, path: str) -> DataFrame:
    models_df = spark.read.schema(from_arrow_schema(_MODEL_SCHEMA)).parquet(path)
    return models_df.selectExpr(
        "* EXCEPT (saved_at)", "unix_micros(saved_at) AS saved_at_us"
    )


def _from_row(row: Row) -> Model:
    scaling = () if row.means is None else (tuple(row.means), tuple(row.deviations))
    space = FeatureSpace(tuple(row.side_labels), tuple(row.symbol_labels), *scaling)
    return Model(
        space, row.centers, row.threshold, row.symbol, row.model_id, row.saved_at_us
    )


def load_latest(spark: SparkSession, path: str, count: int) -> list[Model]:
    """Load up to `count` models with the highest ids, newest first, excluding superseded ones."""
    rows = _read_model_rows(spark, path).orderBy(F.desc("model_id")).take(count)
    min_id = max(
        (row.replaces_below for row in rows if row.replaces_below), default=None
    )
    return [_from_row(row) for row in rows if min_id is None or row.model_id >= min_id]


def load_all(spark: SparkSession, path: str) -> list[Model]:
    """Load all models that have not been superseded, oldest first."""
    models = load_latest(spark, path, MAX_MODELS + 1)
    if len(models) > MAX_MODELS:
        raise ValueError(
            f"Expected at most {MAX_MODELS:,} saved models, but there are more."
        )
    return models[::-1]


def load_newest(spark: SparkSession, path: str) -> Model:
    """Load the model with the highest id."""
    latest = load_latest(spark, path, 1)
    if not latest:
        raise FileNotFoundError(f"No model has been saved at {path}.")
    return latest[0]


def load_active(spark: SparkSession, path: str) -> list[Model]:
    """Load the newest model for scoring or, if it is symbol-specific, the newest per symbol."""
    newest = load_newest(spark, path)
    if newest.symbol is None:
        return [newest]
    recent_models = reversed(load_latest(spark, path, MAX_MODELS))
    latest_by_symbol = {
        m.symbol: m for m in recent_models if m.symbol and m.space == newest.space
    }
    return list(latest_by_symbol.values())


def load_by_id(spark: SparkSession, path: str, model_ids: Sequence[int]) -> list[Model]:
    """Load the models with the given ids, oldest first, including superseded ones."""
    rows = fetch(
        _read_model_rows(spark, path).where(F.col("model_id").isin(model_ids)),
        "models",
        MAX_MODELS,
    )
    return sorted(map(_from_row, rows), key=lambda model: model.model_id)


def _append(
    spark: SparkSession, models: Sequence[Model], path: str, replaces: bool
) -> list[Model]:
    latest = load_latest(spark, path, 1) if storage.exists(spark, path) else []
    if latest or not replaces or any(model.model_id is None for model in models):
        next_id = latest[0].model_id + 1 if latest else 1
        now_us = time.time_ns() // 1000
        models = [
            replace(m, model_id=n, saved_at_us=now_us)
            for n, m in enumerate(models, next_id)
        ]
    tombstone = {"replaces_below": models[0].model_id} if replaces and latest else {}
    rows = [
        {**asdict(m), **asdict(m.space), "saved_at": m.saved_at_us, **tombstone}
        for m in models
    ]
    models_df = spark.createDataFrame(pa.Table.from_pylist(rows, _MODEL_SCHEMA))
    models_df.coalesce(1).write.mode("append").parquet(path)
    return list(models)


def save(spark: SparkSession, models: Sequence[Model], path: str) -> list[Model]:
    """Atomically replace the models at `path`, assigning ids above all earlier ones.

    Models saved elsewhere keep their ids if `path` is empty. Concurrent writers are not supported.
    """
    require_replaceable(spark, path)
    return _append(spark, models, path, replaces=True)


def add_all(spark: SparkSession, models: Sequence[Model], path: str) -> list[Model]:
    """Atomically append `models` as the newest models, keeping the existing ones."""
    return _append(spark, models, path, replaces=False)


def add(spark: SparkSession, model: Model, path: str) -> Model:
    """Append a single model; see `add_all`."""
    return add_all(spark, [model], path)[0]
