"""NumPy reference implementations of the model's calculations, used to validate the Spark jobs."""

from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from tests.comparing import run_sql
from tradewatch.plans.sql import duckdb_sql


@dataclass(frozen=True)
class Dataset:
    """A data directory's clean trades, sorted by `line_id` and scored by its latest model."""

    trades: pd.DataFrame

    @property
    def saved_centers(self) -> np.ndarray:
        return np.stack(self.trades.centers.iloc[0])

    @property
    def saved_vectors(self) -> np.ndarray:
        return np.stack(self.trades.features_array)

    def vectors(self, train_rows=slice(None)) -> np.ndarray:
        """Build feature vectors for all trades, fitting the one-hot labels on `train_rows`."""
        columns = [
            self.trades[name]
            for name in ("price", "volume", "hour_of_day", "day_of_week")
        ]
        for categorical_col in ("side", "symbol"):
            counts = Counter(self.trades[categorical_col][train_rows])
            labels = sorted(counts, key=lambda label: (-counts[label], label))
            columns += [self.trades[categorical_col] == label for label in labels]
        return np.column_stack(columns).astype(float)


@cache
def dataset(data_dir: str) -> Dataset:
    scored_pdf = run_sql(duckdb_sql("scored_trades"), data_dir).to_pandas()
    return Dataset(scored_pdf.sort_values("line_id", ignore_index=True))


def distances(vectors: np.ndarray, centers) -> np.ndarray:
    return np.linalg.norm(
        vectors[:, None, :] - np.array(list(centers))[None, :, :], axis=2
    )


def means(
    vectors: np.ndarray, assignments: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Return each cluster's mean, falling back to its current center if the cluster is empty."""
    clusters = [
        vectors[assignments == cluster_id] for cluster_id in range(len(centers))
    ]
    return np.array(
        [
            points.mean(axis=0) if len(points) else c
            for points, c in zip(clusters, centers)
        ]
    )


def within_cluster_sse(vectors: np.ndarray, assignments) -> float:
    """Return the sum of squared distances from each vector to its cluster mean."""
    assignments = np.asarray(assignments)
    clusters = [vectors[assignments == cluster_id] for cluster_id in set(assignments)]
    return sum(((points - points.mean(axis=0)) ** 2).sum() for points in clusters)


def percentile_99(values) -> float:
    return np.sort(values)[-(-99 * len(values) // 100) - 1]


def assert_approx_quantile(
    estimate: float, values, quantile: float, relative_error: float
) -> None:
    """Assert that `estimate` is in `values` and within `relative_error` * N + 1 ranks of the quantile."""
    values = np.asarray(values, dtype=float)
    ties = np.isclose(values, estimate, rtol=1e-12, atol=0)
    assert ties.any(), f"{estimate} was never observed"
    min_rank = ((values < estimate) & ~ties).sum() + 1
    rank_tolerance = relative_error * len(values) + 1
    assert (
        min_rank - rank_tolerance
        <= quantile * len(values)
        <= min_rank + ties.sum() - 1 + rank_tolerance
    )


def assert_converged(vectors: np.ndarray, centers, tolerance: float = 0.01) -> float:
    """Assert that centers are distinct and near the means of non-empty clusters. Return the total cost."""
    centers = np.array(list(centers))
    assert len(np.unique(centers, axis=0)) == len(centers)
    distance_matrix = distances(vectors, centers)
    for cluster_id in range(len(centers)):
        in_cluster = distance_matrix.argmin(axis=1) == cluster_id
        assert in_cluster.any()
        cost = (distance_matrix[in_cluster, cluster_id] ** 2).sum()
        assert (
            within_cluster_sse(vectors[in_cluster], [0] * in_cluster.sum())
            >= (1 - tolerance) * cost - 1e-12
        )
    return (distance_matrix.min(axis=1) ** 2).sum()
