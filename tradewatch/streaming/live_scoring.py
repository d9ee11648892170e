"""Score topic records as they arrive, using either a fixed model or the latest saved one."""

import logging
import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tradewatch.functions.literals import nested_literal
from tradewatch.model import Model
from tradewatch.operators.scoring import filter_anomalies, latest_model_index, score
from tradewatch.operators.validation import (
    DEFAULT_RULES,
    ValidationRules,
    clean_records,
)
from tradewatch.sources import models, storage
from tradewatch.sources.sinks import batch_folder, batch_sink, file_sink, read_batches

SCORED_SCHEMA = (
    "partition_id bigint, record_offset bigint, symbol string, side string, price double,"
    " volume double, ts timestamp, cluster int, anomaly_score double, anomaly_prediction int"
)
_SCORED_WITH_MODEL_ID_SCHEMA = f"{SCORED_SCHEMA}, model_id bigint"

log = logging.getLogger(__name__)


def _score_records(
    records: DataFrame, active_models: Sequence[Model], rules: ValidationRules
) -> DataFrame:
    scored = score(clean_records(records, rules), *active_models)
    return scored.selectExpr(*StructType.fromDDL(SCORED_SCHEMA).names)


def score_topic(
    records: DataFrame,
    model: Model,
    scored_path: str,
    checkpoint: str,
    rules: ValidationRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Validate and score every record, and append the trades to a Parquet directory."""
    return file_sink(_score_records(records, [model], rules), scored_path, checkpoint)


def write_alerts(
    spark: SparkSession, scored_path: str, alerts_path: str, checkpoint: str
) -> DataStreamWriter:
    """Stream the output of `score_topic` and append each anomaly to `alerts_path`."""
    # Create the sink's metadata log directory first, so the source uses that log from the start.
    storage.create_directory(spark, f"{scored_path}/{storage.STREAM_LOG}")
    scored = spark.readStream.schema(SCORED_SCHEMA).parquet(scored_path)
    return file_sink(filter_anomalies(scored), alerts_path, checkpoint)


def read_scored(spark: SparkSession, path: str) -> DataFrame:
    """Read the trades written by `score_topic` or the alerts written by `write_alerts`."""
    return spark.read.schema(SCORED_SCHEMA).parquet(path)


def score_with_latest_model(
    records: DataFrame,
    models_path: str,
    folder: str,
    rules: ValidationRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Score each micro-batch with the models active at its first attempt, and write its alerts.

    The model IDs are pinned before any output is written, so a batch retried after a crash
    produces the same predictions even if newer models have been saved since.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        active_models = models.load_active(spark, models_path)
        latest_ids = sorted(model.model_id for model in active_models)
        pinned_ids = storage.get_or_create_json(
            spark, f"{folder}/_models/{batch_id}.json", lambda: latest_ids
        )
        if pinned_ids != latest_ids:
            active_models = models.load_by_id(spark, models_path, pinned_ids)
        model_ids_expr = nested_literal(
            [model.model_id for model in active_models], "array<bigint>"
        )
        scored = _score_records(batch, active_models, rules).selectExpr(
            "*", f"{model_ids_expr}[{latest_model_index(active_models)}] AS model_id"
        )
        scored_path = batch_folder(f"{folder}/scored", batch_id)
        alerts_path = batch_folder(f"{folder}/alerts", batch_id)
        storage.write_directory_atomically(spark, scored_path, scored.write.parquet)
        alerts = filter_anomalies(
            spark.read.schema(_SCORED_WITH_MODEL_ID_SCHEMA).parquet(scored_path)
        )
        storage.write_directory_atomically(spark, alerts_path, alerts.write.parquet)

    return batch_sink(records, folder, write_batch)


def read_scored_with_models(spark: SparkSession, folder: str) -> DataFrame:
    """Read the trades written by `score_with_latest_model`, each with its `model_id`."""
    return read_batches(spark, f"{folder}/scored", _SCORED_WITH_MODEL_ID_SCHEMA).drop(
        "micro_batch"
    )


def read_alerts_with_models(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts (anomalous trades) written by `score_with_latest_model`."""
    return read_batches(spark, f"{folder}/alerts", _SCORED_WITH_MODEL_ID_SCHEMA).drop(
        "micro_batch"
    )


@contextmanager
def in_background(
    spark: SparkSession, retrain: Callable[[], Model], pause: float | None = None
) -> Iterator[None]:
    """Run `retrain` in a background thread, once or repeatedly with `pause` seconds between runs.

    Exiting the context waits for any run in progress. In repeating mode, failures are logged and
    retried while scoring continues; a one-off run raises its error on exit. Jobs use the
    `retraining` pool, so under the fair scheduler they cannot starve the streaming queries.
    """
    stop_event = threading.Event()

    def run_retraining_loop() -> None:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", "retraining")
        while True:
            try:
                log.info("Switching to model %s", retrain().model_id)
            except Exception:
                if pause is None:
                    raise
                log.exception("Retraining failed; the current model stays in force")
            if pause is None or stop_event.wait(pause):
                return

    with ThreadPoolExecutor(1, "retraining") as thread_pool:
        future = thread_pool.submit(run_retraining_loop)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
