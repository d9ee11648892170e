"""Lloyd's k-means implemented with Spark aggregations.

MLlib's `KMeans` cannot warm-start from given centers, exclude trades from an iteration, or fit
several models in one scan, and retraining needs all three. Here each iteration is one `groupBy`
with map-side aggregation, so a dominant cluster does not cause skew. When multiple runs share a
scan, each task aggregates whole blocks of trades to avoid duplicating every trade per run.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tradewatch import defaults
from tradewatch.bounded import fetch
from tradewatch.model import NUMERIC_FEATURES, Model
from tradewatch.operators import kmeans_tasks
from tradewatch.operators.columns import aggregate
from tradewatch.operators.features import CATEGORIES, MODEL_INPUTS, with_time_features
from tradewatch.operators.scoring import explode_by_model, with_nearest
from tradewatch.workspace import cached

# Fits that stop while a cluster's cost could still drop by more than this fraction rank last.
TOLERABLE_GAIN = 0.05

# Prune a fit if this many iterations at its latest cost reduction would not match a finished fit.
MOVES_TO_CATCH_UP = 3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClusterTotals:
    """Per-cluster trade counts, feature vector sums and sums of squared distances for a model."""

    trades: np.ndarray
    sums: np.ndarray
    squared_distance: np.ndarray

    @staticmethod
    def empty(model: Model) -> "ClusterTotals":
        sums = np.zeros_like(model.centers)
        return ClusterTotals(np.zeros(len(sums), np.int64), sums, np.zeros(len(sums)))

    def means(self, model: Model) -> np.ndarray:
        """Return the mean of each cluster. Empty clusters keep their center from `model`."""
        sizes = self.trades[:, None]
        return np.where(sizes > 0, self.sums / np.maximum(sizes, 1), model.centers)

    def shifts(self, model: Model) -> np.ndarray:
        """Return the distance from each center of `model` to the mean of its cluster."""
        return np.linalg.norm(self.means(model) - model.centers, axis=1)


def assign_clusters(points: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add `model`, `cluster` and `squared_distance`, with a row per trade and applicable model."""
    return with_nearest(explode_by_model(points, models), models, "model")


def _collect_partial_sums(assigned: DataFrame) -> list[Row]:
    """Collect aggregates per model, cluster, side and symbol. Labels replace the one-hot slots."""
    partial_sums = aggregate(
        assigned,
        ["model", "cluster", *CATEGORIES],
        trades="count(*)",
        means=f"array({', '.join(f'avg({name})' for name in NUMERIC_FEATURES)})",
        squared_distance="sum(squared_distance)",
    )
    return sorted(fetch(partial_sums, "combinations of cluster, side and symbol"))


def _merge_partial_sums(
    partial_sums: Sequence[Row], models: Sequence[Model]
) -> list[ClusterTotals]:
    totals = [ClusterTotals.empty(model) for model in models]
    for row in partial_sums:
        mean = models[row.model].space.vectors(row.means, [row.side], [row.symbol])[0]
        totals[row.model].trades[row.cluster] += row.trades
        totals[row.model].sums[row.cluster] += row.trades * mean
        totals[row.model].squared_distance[row.cluster] += row.squared_distance
    return totals


def cluster_totals(assigned: DataFrame, models: Sequence[Model]) -> list[ClusterTotals]:
    """Aggregate assigned trades for each cluster of each model."""
    return _merge_partial_sums(_collect_partial_sums(assigned), models)


def _pack_blocks(points: DataFrame) -> DataFrame:
    """Pack `points` into blocks by side and symbol within each partition, without a shuffle."""
    trades = with_time_features(points).selectExpr(*MODEL_INPUTS)
    sorted_trades = trades.sortWithinPartitions(F.xxhash64(*CATEGORIES))
    return sorted_trades.mapInArrow(
        kmeans_tasks.pack, from_arrow_schema(kmeans_tasks.BLOCK_SCHEMA)
    )


def _to_task_centers(model: Model, salt: int | None) -> kmeans_tasks.Centers:
    def get_label_costs(category: str) -> dict[str | None, np.ndarray]:
        labels = [*model.space.labels(category), None]
        return dict(zip(labels, model.label_costs(category, labels)))

    numeric_centers = np.array(model.centers)[:, : len(NUMERIC_FEATURES)]
    scaling = model.space.scaling() if model.space.is_scaled else None
    return kmeans_tasks.Centers(
        model.symbol, numeric_centers, *map(get_label_costs, CATEGORIES), scaling, salt
    )


def _compute_totals_and_samples(
    blocks: DataFrame, models: Sequence[Model], salts: Sequence[int | None]
) -> tuple[list[ClusterTotals], dict[int, np.ndarray]]:
    """Compute cluster totals and, in the same scan, sample a new center for each model with a salt.

    As in k-means++, vectors are weighted by squared distance. Sampling uses exponential keys
    derived from a hash of each vector, so the result is independent of partitioning. Samples are
    keyed by model index. A model gets no sample if all trades coincide with its centers.
    """
    sum_partition = partial(
        kmeans_tasks.sum_cells, list(map(_to_task_centers, models, salts))
    )
    slots = range(len(NUMERIC_FEATURES))
    merged = aggregate(
        blocks.mapInArrow(
            sum_partition, from_arrow_schema(kmeans_tasks.PARTIAL_SUM_SCHEMA)
        ),
        ["model", "cluster", *CATEGORIES],
        trades="sum(trades)",
        means=f"array({', '.join(f'sum(sums[{slot}]) / sum(trades)' for slot in slots)})",
        squared_distance="sum(squared_distance)",
        speed="max(speed)",
        winner=f"array({', '.join(f'max_by(winner[{slot}], speed)' for slot in slots)})",
    )
    partial_sums = sorted(fetch(merged, "combinations of cluster, side and symbol"))
    samples = {
        row.model: models[row.model].space.vectors(
            row.winner, [row.side], [row.symbol]
        )[0]
        for row in sorted(partial_sums, key=lambda row: row.speed)
        if row.speed > 0
    }
    return _merge_partial_sums(partial_sums, models), samples


@dataclass
class _Fit:
    """State of one k-means run targeting `clusters` centers.

    Fits with the same `contest` key (symbol and cluster count) are compared with each other.
    `unrest` is set when the fit finishes, to the largest relative cost reduction that any cluster
    could still achieve.
    """

    model: Model
    clusters: int
    moves_left: int
    cost: float = np.inf
    saving: float = np.inf
    has_moved: bool = False
    unrest: float = np.inf

    @property
    def contest(self) -> tuple[str | None, int]:
        return self.model.symbol, self.clusters

    def advance(
        self, totals: ClusterTotals, sample: np.ndarray | None, settled_gain: float
    ) -> None:
        """Finish the fit, or move the centers to their means and add `sample` if one is missing."""
        non_empty = totals.trades > 0
        costs = totals.squared_distance
        needs_center = non_empty.sum() < self.clusters and costs.any()
        if non_empty.all() and not needs_center:
            self.saving = self.cost - costs.sum() if np.isfinite(self.cost) else np.inf
            self.cost = costs.sum()
            gains = totals.trades * totals.shifts(self.model) ** 2
            max_gain = np.nan_to_num(gains[costs > 0] / costs[costs > 0], nan=1).max(
                initial=0
            )
            if (self.has_moved and max_gain <= settled_gain) or not self.moves_left:
                self.unrest = max_gain
                return
            self.has_moved, self.moves_left = True, self.moves_left - 1
        centers = np.where(
            (costs == 0)[:, None], self.model.centers, totals.means(self.model)
        )
        new_centers = [sample] if needs_center and sample is not None else []
        self.model = self.model.moved_to([*centers[non_empty], *new_centers])

    def is_beaten(self, other: "_Fit") -> bool:
        """Return whether `other` is a comparable fit that finished below our projected cost."""
        is_comparable = other.contest == self.contest and other.unrest <= TOLERABLE_GAIN
        projected_cost = self.cost - MOVES_TO_CATCH_UP * self.saving
        return (
            is_comparable and np.isfinite(self.saving) and other.cost < projected_cost
        )


def _run_iteration(
    blocks: DataFrame, fits: Sequence[_Fit], rng: np.random.Generator
) -> list[tuple]:
    """Return each fit's totals and, while any fit lacks centers, a sample for each that needs one.

    Sampling is more expensive than computing totals, so a fit with all its centers is sampled
    only if it turns out to have an empty cluster, in a second scan.
    """
    models = [fit.model for fit in fits]
    needs_center = [len(fit.model.centers) < fit.clusters for fit in fits]
    salts = rng.integers(2**63, size=len(fits)).tolist() if any(needs_center) else []
    first_scan_salts = [
        salts[i] if needed else None for i, needed in enumerate(needs_center)
    ]
    totals, samples = _compute_totals_and_samples(blocks, models, first_scan_salts)
    if to_reseed := [
        i for i in range(len(salts)) if not (needs_center[i] or totals[i].trades.all())
    ]:
        reseed_args = [models[i] for i in to_reseed], [salts[i] for i in to_reseed]
        samples |= {
            to_reseed[j]: sample
            for j, sample in _compute_totals_and_samples(blocks, *reseed_args)[
                1
            ].items()
        }
    return [(total, samples.get(i)) for i, total in enumerate(totals)]


def fit_models(
    points: DataFrame,
    starts: Sequence[Model],
    clusters: Sequence[int],
    max_iterations: int = defaults.MAX_ITERATIONS,
    settled_gain: float = defaults.CONVERGENCE_GAIN,
    seed: int = defaults.SEED,
) -> list[Model]:
    """Fit each initial model in `starts` to `points`, with its k from `clusters`, in shared scans.

    Each scan moves the centers to their means and samples one more for any fit with too few, so a
    model has fewer than k centers only if it has fewer than k distinct vectors. A fit converges
    when no center update would reduce its cluster's cost by a fraction above `settled_gain`. It
    stops early if it is pruned, or after `max_iterations` updates with all its centers.

    Returns the model with the lowest cost over all points for each symbol and k. Its centers are
    sorted to keep cluster IDs stable.
    """
    fits = [
        _Fit(initial_model, k, max_iterations)
        for initial_model, k in zip(starts, clusters)
    ]
    rng, active = np.random.default_rng(seed), fits
    with cached(_pack_blocks(points)) as blocks:
        for _ in range(2 * (max_iterations + max(clusters))):
            for fit, (totals, sample) in zip(
                active, _run_iteration(blocks, active, rng)
            ):
                fit.advance(totals, sample, settled_gain)
            active = [
                f
                for f in active
                if np.isinf(f.unrest) and not any(map(f.is_beaten, fits))
            ]
            if not active:
                break
    best_models = []
    for group_key in dict.fromkeys(fit.contest for fit in fits):
        candidates = (fit for fit in fits if fit.contest == group_key)
        best_fit = min(
            candidates, key=lambda fit: (fit.unrest > TOLERABLE_GAIN, fit.cost)
        )
        if best_fit.unrest > settled_gain:
            log.warning("The best fit still moved after %d iterations", max_iterations)
        best_models.append(best_fit.model.moved_to(sorted(best_fit.model.centers)))
    return best_models


def refine_centers(
    points: DataFrame,
    model: Model,
    max_iterations: int = defaults.MAX_ITERATIONS,
    tolerance: float = defaults.CENTER_TOLERANCE,
) -> Model:
    """Update the centers of `model` until none moves more than `tolerance`, keeping cluster IDs."""
    for _ in range(max_iterations):
        [totals] = cluster_totals(assign_clusters(points, [model]), [model])
        max_shift = totals.shifts(model).max()
        model = model.moved_to(totals.means(model))
        if max_shift <= tolerance:
            break
    return model
