"""Incrementally update a model's cluster centers from a stream, one landing date at a time.

Each trade is assigned to the nearest center as of the start of its landing date, and each center is
the mean of all trades ever assigned to it. Counts and sums are saved with the centers after each
date, so history is never rescanned and a date may span any number of micro-batches.
"""

import json
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tradewatch.bounded import fetch
from tradewatch.functions.clock import utc_date
from tradewatch.model import Model
from tradewatch.operators import kmeans
from tradewatch.operators.features import MODEL_INPUTS, with_time_features
from tradewatch.sources import storage
from tradewatch.sources.sinks import batch_sink
from tradewatch.workspace import cached

_HISTORY_SCHEMA = (
    "landed_date date, batch_id bigint, center array<array<double>>, new_trades array<bigint>,"
    " total_trades array<bigint>"
)


@dataclass(frozen=True)
class _State:
    """Cluster state after one landing date of one micro-batch. Arrays have one entry per cluster."""

    number: int
    landed_date: str
    batch_id: int
    opening_center: np.ndarray
    center: np.ndarray
    new_trades: np.ndarray
    total_trades: np.ndarray
    total_sum: np.ndarray

    def on(self, landed_date: str) -> "_State":
        """Return the state advanced to `landed_date` (an ISO date), ready for that date's trades."""
        if landed_date < self.landed_date:
            raise ValueError(
                f"Trades landed on {landed_date} arrived after those of {self.landed_date}."
            )
        if landed_date == self.landed_date:
            return self
        zero_counts = np.zeros_like(self.new_trades)
        return replace(
            self,
            landed_date=landed_date,
            opening_center=self.center,
            new_trades=zero_counts,
        )

    def adding(self, totals: kmeans.ClusterTotals, batch_id: int) -> "_State":
        counts = self.total_trades + totals.trades
        sums = self.total_sum + totals.sums
        cluster_sizes = counts[:, None]
        return replace(
            self,
            number=self.number + 1,
            batch_id=batch_id,
            center=np.where(
                cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), self.center
            ),
            new_trades=self.new_trades + totals.trades,
            total_trades=counts,
            total_sum=sums,
        )


def _state_path(folder: str, number: int) -> str:
    return f"{folder}/days/{number:012}.json"


def _save_state(spark: SparkSession, state: _State, folder: str) -> None:
    path = _state_path(folder, state.number)
    storage.publish_text(
        spark, path, json.dumps(vars(state), default=np.ndarray.tolist)
    )


def _load_latest_state(spark: SparkSession, folder: str, start: Model) -> _State:
    num_states = storage.find_next_sequence_number(spark, partial(_state_path, folder))
    if not num_states:
        empty = kmeans.ClusterTotals.empty(start)
        centers = np.array(start.centers)
        return _State(
            -1, "", -1, centers, centers, empty.trades, empty.trades, empty.sums
        )
    state_dict = json.loads(
        storage.read_text(spark, _state_path(folder, num_states - 1))
    )
    arrays = {
        name: np.array(value)
        for name, value in state_dict.items()
        if isinstance(value, list)
    }
    return _State(**state_dict | arrays)


def _process_micro_batch(
    points: DataFrame, batch_id: int, start: Model, folder: str
) -> None:
    state = _load_latest_state(points.sparkSession, folder, start)
    # Sort by date so most cached blocks hold a single date and each date's scan can prune the rest.
    with cached(points.sortWithinPartitions("landed_date")) as sorted_points:
        dates = fetch(sorted_points.select("landed_date").distinct(), "landing dates")
        for landed_date in sorted(date.isoformat() for (date,) in dates):
            already_applied = (
                state.batch_id == batch_id and landed_date <= state.landed_date
            )
            if already_applied:
                continue
            state = state.on(landed_date)
            opening_models = [start.moved_to(state.opening_center)]
            assigned = kmeans.assign_clusters(
                sorted_points.filter(f"landed_date = DATE'{landed_date}'"),
                opening_models,
            )
            state = state.adding(
                kmeans.cluster_totals(assigned, opening_models)[0], batch_id
            )
            _save_state(points.sparkSession, state, folder)


def update_centers(trades: DataFrame, start: Model, folder: str) -> DataStreamWriter:
    """Update the centers of the `start` model from clean trades arriving in landing date order."""
    storage.create_directory(trades.sparkSession, f"{folder}/days")
    points = with_time_features(trades).selectExpr(
        *MODEL_INPUTS, f"{utc_date('landed_at')} AS landed_date"
    )
    return batch_sink(
        points, folder, partial(_process_micro_batch, start=start, folder=folder)
    )


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cluster's center and its daily and cumulative trade counts after each landing date."""
    explode_clusters = (
        "posexplode(arrays_zip(center, new_trades, total_trades)) AS (cluster, figures)"
    )
    return (
        spark.read.json(f"{folder}/days", _HISTORY_SCHEMA)
        .selectExpr(
            "*", "max(batch_id) OVER (PARTITION BY landed_date) AS last_batch_id"
        )
        .filter("batch_id = last_batch_id")
        .selectExpr("landed_date", explode_clusters)
        .selectExpr("landed_date", "cluster", "figures.*")
    )


def load_current_model(spark: SparkSession, folder: str, start: Model) -> Model:
    """Return the `start` model with the latest centers, ready for scoring or saving."""
    return start.moved_to(_load_latest_state(spark, folder, start).center)
