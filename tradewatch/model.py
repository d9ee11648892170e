"""Anomaly model definition: a feature space, cluster centres and a threshold."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

NUMERIC_FEATURES = ("price", "volume", "hour_of_day", "day_of_week")


def one_hot_encode(values: Sequence[str | None], labels: Sequence[str]) -> np.ndarray:
    """One-hot encode `values` against `labels`. Unknown values produce all-zero rows."""
    indicators = [[value == label for label in labels] for value in values]
    return np.array(indicators, dtype=float).reshape(len(values), len(labels))


@dataclass(frozen=True)
class FeatureSpace:
    """The layout of a trade's feature vector: numeric features, one-hot side, one-hot symbol.

    If `means` and `deviations` are set, the numeric features are standardised. A feature with zero
    standard deviation is scaled to 0.
    """

    side_labels: tuple[str, ...]
    symbol_labels: tuple[str, ...]
    means: tuple[float, ...] | None = None
    deviations: tuple[float, ...] | None = None

    @property
    def is_scaled(self) -> bool:
        return self.means is not None

    @property
    def width(self) -> int:
        return len(NUMERIC_FEATURES) + len(self.side_labels) + len(self.symbol_labels)

    def labels(self, category: str) -> tuple[str, ...]:
        """Return the labels of `side` or `symbol` in encoding order."""
        return self.side_labels if category == "side" else self.symbol_labels

    def slots(self, category: str) -> slice:
        """Return the slice of the feature vector that encodes `side` or `symbol`."""
        start = len(NUMERIC_FEATURES) + (
            0 if category == "side" else len(self.side_labels)
        )
        return slice(start, start + len(self.labels(category)))

    def scaling(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and scales of the numeric features, for `(x - offset) * scale`."""
        if not self.is_scaled:
            return np.zeros(len(NUMERIC_FEATURES)), np.ones(len(NUMERIC_FEATURES))
        scales = [1 / stddev if stddev > 0 else 0.0 for stddev in self.deviations]
        return np.array(self.means), np.array(scales)

    def vectors(
        self, features: Sequence, sides: Sequence[str], symbols: Sequence[str]
    ) -> np.ndarray:
        """Build vectors for a small batch of trades from unscaled numeric features and labels."""
        offsets, scales = self.scaling()
        scaled = (
            np.array(features, dtype=float).reshape(-1, len(offsets)) - offsets
        ) * scales
        return np.hstack(
            [
                scaled,
                one_hot_encode(sides, self.side_labels),
                one_hot_encode(symbols, self.symbol_labels),
            ]
        )


@dataclass(frozen=True)
class Model:
    """Scores trades by distance to the nearest centre; scores of `threshold` or more are flagged.

    `symbol` is set if the model applies to a single market. `model_id` and `saved_at_us` (epoch
    microseconds) are set once the model has been saved.
    """

    space: FeatureSpace
    centers: tuple[tuple[float, ...], ...]
    threshold: float = float("inf")
    symbol: str | None = None
    model_id: int | None = None
    saved_at_us: int | None = None

    def __post_init__(self) -> None:
        centers = tuple(tuple(map(float, center)) for center in self.centers)
        if not centers or any(len(center) != self.space.width for center in centers):
            raise ValueError(
                f"A model needs one or more centres of {self.space.width} values."
            )
        object.__setattr__(self, "centers", centers)

    def moved_to(self, centers: Sequence[Sequence[float]]) -> "Model":
        """Return an unsaved copy of the model with the given centres."""
        return replace(self, centers=centers, model_id=None, saved_at_us=None)

    def label_costs(self, category: str, values: Sequence[str | None]) -> np.ndarray:
        """Return each side or symbol's contribution to the squared distance to each centre."""
        center_components = np.array(self.centers)[:, self.space.slots(category)]
        encoded = one_hot_encode(values, self.space.labels(category))
        return ((encoded[:, None, :] - center_components[None, :, :]) ** 2).sum(axis=2)
