"""Fit anomaly models to clean trades, including category labels, centres and thresholds."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from tradewatch import defaults
from tradewatch.functions.literals import number
from tradewatch.model import FeatureSpace, Model
from tradewatch.operators import kmeans, seeding
from tradewatch.operators.features import MODEL_INPUTS, Profile, training_rows
from tradewatch.operators.quantiles import exact_quantiles, compute_quantiles
from tradewatch.workspace import cached

_SCORE = "sqrt(squared_distance)"


class NoTradesError(ValueError):
    """Raised when there are no trades to train on."""


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. `scaled` standardises the numeric features before fitting.

    `starts` initialisations are fitted together on all trades, and the lowest-cost model is kept.
    Each stops when updating a centre would reduce its cluster's sum of squared distances by at most
    the fraction `settled_gain`, or after `max_iterations` iterations.
    """

    clusters: int = defaults.CLUSTERS
    scaled: bool = False
    quantile: float = defaults.ANOMALY_QUANTILE
    quantile_error: float = defaults.QUANTILE_ERROR
    max_iterations: int = defaults.MAX_ITERATIONS
    seed: int = defaults.SEED
    starts: int = defaults.NUM_STARTS
    settled_gain: float = defaults.CONVERGENCE_GAIN

    def __post_init__(self) -> None:
        if min(self.clusters, self.max_iterations, self.starts) < 1:
            raise ValueError("clusters, max_iterations and starts must be at least 1.")
        if not (0 <= self.quantile <= 1 and 0 <= self.quantile_error < 1):
            raise ValueError("quantile and quantile_error must lie between 0 and 1.")


DEFAULT_SETTINGS = TrainingSettings()


@dataclass(frozen=True)
class TrimmedFit:
    """A model refitted without outliers, and the model that identified them in the last iteration."""

    model: Model
    before_last_move: Model


class Trainer:
    """Fits models to one training set. Create it with `trainer`, which caches the data."""

    def __init__(
        self, points: DataFrame, settings: TrainingSettings = DEFAULT_SETTINGS
    ):
        self.points = points
        self.settings = settings

    @cached_property
    def profile(self) -> Profile:
        """Counts and moments of the training rows, by label."""
        profile = Profile.of(self.points)
        if not profile.trades:
            raise NoTradesError("There are no clean trades to train on.")
        return profile

    def fit(self) -> Model:
        """Fit and calibrate one global model for all symbols."""
        return self.calibrate(self.fit_centers([self.settings.clusters]))[0]

    def _converge(
        self, space: FeatureSpace, model_specs: Sequence[tuple[int, str | None]]
    ) -> list[Model]:
        """Return the best fit for each (cluster count, symbol) pair, sharing scans across fits."""
        settings = self.settings
        initial_models = [
            model
            for k, symbol in model_specs
            for model in seeding.starts(self.profile, space, k, settings.starts, symbol)
        ]
        cluster_counts = [k for k, _ in model_specs for _ in range(settings.starts)]
        stop_criteria = (settings.max_iterations, settings.settled_gain)
        return kmeans.fit_models(
            self.points, initial_models, cluster_counts, *stop_criteria, settings.seed
        )

    def fit_centers(self, cluster_counts: Sequence[int]) -> list[Model]:
        """Fit one model per cluster count, without calibrating thresholds."""
        space = self.profile.space(self.settings.scaled)
        return self._converge(space, [(k, None) for k in cluster_counts])

    def fit_per_symbol(self, sides: Sequence[str] = defaults.SIDES) -> list[Model]:
        """Fit one unscaled model per symbol, in shared scans distributed across all executors."""
        model_specs = [
            (self.settings.clusters, symbol) for symbol in self.profile.labels("symbol")
        ]
        return self.calibrate(
            self._converge(FeatureSpace(tuple(sides), ()), model_specs)
        )

    def refit(self, model: Model) -> Model:
        """Warm-start training from the centres of `model` and recalibrate its threshold."""
        return self.calibrate(
            [kmeans.refine_centers(self.points, model, self.settings.max_iterations)]
        )[0]

    def refit_without_outliers(self, model: Model, iterations: int = 5) -> TrimmedFit:
        """Run trimmed k-means, excluding scores at or above the exact quantile in each iteration.

        No score changes by more than the largest centre shift, so neither does the quantile. This
        bounds the quantile search in the next iteration.
        """
        previous, bounds = model, None
        for _ in range(iterations):
            assigned = kmeans.assign_clusters(self.points, [model])
            thresholds = exact_quantiles(
                assigned, _SCORE, self.settings.quantile, near=bounds
            )
            if not thresholds:
                raise NoTradesError("There are no clean trades to train on.")
            previous = replace(model, threshold=thresholds[0])
            inliers = assigned.filter(f"{_SCORE} < {number(previous.threshold)}")
            [totals] = kmeans.cluster_totals(inliers, [previous])
            model = previous.moved_to(totals.means(previous))
            max_shift = totals.shifts(previous).max()
            bounds = (previous.threshold - max_shift, previous.threshold + max_shift)
        return TrimmedFit(model, previous)

    def calibrate(self, models: Sequence[Model]) -> list[Model]:
        """Set each model's threshold to its score quantile. Models with no trades are unchanged."""
        thresholds = compute_quantiles(
            kmeans.assign_clusters(self.points, models),
            _SCORE,
            self.settings.quantile,
            self.settings.quantile_error,
            by="model",
        )
        return [
            replace(model, threshold=thresholds.get(index, model.threshold))
            for index, model in enumerate(models)
        ]


@contextmanager
def trainer(
    trades: DataFrame, settings: TrainingSettings = DEFAULT_SETTINGS
) -> Iterator[Trainer]:
    """Yield a `Trainer` over the six model inputs of `trades`, cached until the context exits."""
    with cached(training_rows(trades).selectExpr(*MODEL_INPUTS)) as points:
        yield Trainer(points, settings)
