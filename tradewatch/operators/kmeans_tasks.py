"""Executor-side k-means: pack trades into blocks and compute partial sums for multiple models.

These functions run inside `mapInArrow`. They are pickled by value for the executors, so they import
nothing from this package.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# `numbers` stores a block's features as doubles: all prices, then volumes, hours and weekdays.
BLOCK_SCHEMA = pa.schema(
    {"side": pa.string(), "symbol": pa.string(), "numbers": pa.binary()}
)
PARTIAL_SUM_SCHEMA = pa.schema(
    {
        "model": pa.int32(),
        "cluster": pa.int32(),
        "side": pa.string(),
        "symbol": pa.string(),
        "trades": pa.int64(),
        "sums": pa.list_(pa.float64()),
        "squared_distance": pa.float64(),
        "speed": pa.float64(),
        "winner": pa.list_(pa.float64()),
    }
)

# Small enough for a block and its distances to fit in the CPU cache.
TRADES_PER_BLOCK = 10_000

_NUM_FEATURES = 4
_ROUNDING_TOLERANCE = 1e-9

# Keeps sampling weights finite when squaring an extreme price overflows.
_MAX_SQUARED_DISTANCE = 1e280

_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_HASH_SEED = 42

Batches = Iterable[pa.RecordBatch]
Labels = tuple[str, str]

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Centers:
    """Executor-side model parameters. If `salt` is set, the task also samples a new center.

    The costs are the distance penalties per label and center; the `None` key covers unknown labels.
    """

    market: str | None
    numbers: np.ndarray
    side_costs: dict[str | None, np.ndarray]
    symbol_costs: dict[str | None, np.ndarray]
    scaling: tuple[np.ndarray, np.ndarray] | None
    salt: int | None


def _labels(batch: pa.RecordBatch, row: int) -> Labels:
    return batch["side"][row].as_py(), batch["symbol"][row].as_py()


def _iter_label_runs(batches: Batches) -> Iterator[tuple[Labels, np.ndarray]]:
    """Yield the labels and features of each run of consecutive trades with the same labels."""
    for batch in filter(len, batches):
        features = np.array(
            [np.asarray(column) for column in batch.columns[:_NUM_FEATURES]], float
        )
        codes = [
            np.asarray(batch[name].dictionary_encode().indices)
            for name in ("side", "symbol")
        ]
        boundaries = np.flatnonzero(np.diff(codes).any(axis=0)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield _labels(batch, start), features[:, start:end]


def pack(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Pack numeric trade features into `BLOCK_SCHEMA` rows, each for a single side and symbol."""
    for (side, symbol), runs in groupby(_iter_label_runs(batches), itemgetter(0)):
        buffer = np.empty((_NUM_FEATURES, 0))
        for _, features in runs:
            buffer = np.hstack([buffer, features])
            while buffer.shape[1] > TRADES_PER_BLOCK:
                block, buffer = np.hsplit(buffer, [TRADES_PER_BLOCK])
                yield pa.record_batch(
                    [[side], [symbol], [block.tobytes()]], BLOCK_SCHEMA
                )
        yield pa.record_batch([[side], [symbol], [buffer.tobytes()]], BLOCK_SCHEMA)


def _unpack_blocks(batches: Batches) -> Iterator[tuple[Labels, np.ndarray]]:
    for batch in batches:
        for row, packed in enumerate(batch["numbers"]):
            yield _labels(batch, row), np.frombuffer(packed.as_buffer()).reshape(
                _NUM_FEATURES, -1
            )


def _rotate_and_multiply(values: np.ndarray, bits: int, prime: int) -> np.ndarray:
    rotated = values << bits
    rotated |= values >> (64 - bits)
    rotated *= prime
    return rotated


def _xxh64(data: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Compute standard XXH64 for each byte row and its seed. A single row or seed is broadcast."""

    def read_word(start: int, size: int) -> np.ndarray:
        return (
            data[:, start : start + size]
            .view(f"<u{size}")[:, 0]
            .astype(np.uint64, copy=False)
        )

    length, hashes = data.shape[1], seeds + _P5
    if length >= 32:
        lanes = [seeds + _P1 + _P2, seeds + _P2, seeds, seeds - _P1]
        for i in range(length // 32 * 4):
            lanes[i % 4] = _rotate_and_multiply(
                lanes[i % 4] + read_word(8 * i, 8) * _P2, 31, _P1
            )
        hashes = sum(
            _rotate_and_multiply(lane, bits, 1)
            for lane, bits in zip(lanes, (1, 7, 12, 18))
        )
        for lane in lanes:
            hashes = (hashes ^ _rotate_and_multiply(lane * _P2, 31, _P1)) * _P1 + _P4
    hashes += length
    for offset in range(length // 32 * 32, length - 7, 8):
        hashes = (
            _rotate_and_multiply(
                hashes ^ _rotate_and_multiply(read_word(offset, 8) * _P2, 31, _P1),
                27,
                _P1,
            )
            + _P4
        )
    if length % 8 >= 4:
        hashes = (
            _rotate_and_multiply(
                hashes ^ (read_word(length // 8 * 8, 4) * _P1), 23, _P2
            )
            + _P3
        )
    for offset in range(length // 4 * 4, length):
        hashes = _rotate_and_multiply(hashes ^ (read_word(offset, 1) * _P5), 11, _P1)
    for bits, prime in ((33, _P2), (29, _P3)):
        hashes ^= hashes >> bits
        hashes *= prime
    hashes ^= hashes >> 32
    return hashes


def hash_trades(salt: int, labels: Labels, features: np.ndarray) -> np.ndarray:
    """Compute `xxhash64(salt, price, volume, hour_of_day, day_of_week, side, symbol)` per trade."""
    # Adding zero normalizes -0.0 to 0.0 so that both hash the same.
    fields = [
        np.array([salt], "<i8"),
        *(features[:2] + 0.0),
        *features[2:].astype("<i4"),
    ]
    hashes = np.array([_HASH_SEED], np.uint64)
    for values in fields:
        hashes = _xxh64(values[:, None].view(np.uint8), hashes)
    for label in labels:
        if label is not None:
            hashes = _xxh64(np.frombuffer(label.encode(), np.uint8)[None], hashes)
    return hashes


def _candidate_clusters(
    centers: np.ndarray, costs: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return cluster indices, pruning those that cannot be nearest in the trades' bounding box."""
    low = features.min(axis=1)
    high = features.max(axis=1)
    lower_bounds = ((centers.clip(low, high) - centers) ** 2).sum(axis=1) + costs
    upper_bounds = (np.maximum(centers - low, high - centers) ** 2).sum(axis=1) + costs
    return np.flatnonzero(
        ~(lower_bounds > upper_bounds.min() * (1 + _ROUNDING_TOLERANCE))
    )


def _find_nearest_clusters(
    centers: Centers, labels: Labels, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each trade's nearest cluster and squared distance.

    Distance terms are summed in the same order as in scoring. If there is only one candidate
    cluster, its index is returned once for all trades.
    """
    if centers.scaling:
        shifts, factors = centers.scaling
        features = (features - shifts[:, None]) * factors[:, None]
    side_costs = centers.side_costs.get(labels[0], centers.side_costs[None])
    symbol_costs = centers.symbol_costs.get(labels[1], centers.symbol_costs[None])
    clusters = _candidate_clusters(
        centers.numbers, side_costs + symbol_costs, features
    )[::-1]
    distances = np.zeros((len(clusters), features.shape[1]))
    term = np.empty(features.shape[1])
    for distance, cluster in zip(distances, clusters):
        for values, center_value in zip(features, centers.numbers[cluster]):
            distance += np.square(np.subtract(values, center_value, out=term), out=term)
        distance += side_costs[cluster]
        distance += symbol_costs[cluster]
    if len(clusters) == 1:
        return clusters, distances[0]
    # Clusters are in descending order, so the last match has the lowest ID. Faster than `argmin`.
    min_distances = np.fmin.reduce(distances)
    indices = np.arange(len(clusters), dtype=np.min_scalar_type(len(clusters)))[:, None]
    return (
        clusters.take(((distances == min_distances) * indices).max(axis=0)),
        min_distances,
    )


class _ClusterAccumulator:
    """Per-cluster sums and a distance-weighted sample trade for one model, side and symbol."""

    def __init__(self, centers: Centers, labels: Labels):
        self.centers, self.labels = centers, labels
        self.trades = np.zeros(len(centers.numbers), np.int64)
        self.sums = np.zeros((_NUM_FEATURES + 1, len(self.trades)))
        self.speed, self.winner = 0.0, None

    def add(self, features: np.ndarray) -> None:
        clusters, distances = _find_nearest_clusters(
            self.centers, self.labels, features
        )
        if len(clusters) == 1:
            self.trades[clusters[0]] += len(distances)
            self.sums[:, clusters[0]] += [*features.sum(axis=1), distances.sum()]
        else:
            self.trades += np.bincount(clusters, minlength=len(self.trades))
            for sums, values in zip(self.sums, (*features, distances)):
                sums += np.bincount(clusters, values, len(sums))
        if self.centers.salt is not None:
            hashes = hash_trades(self.centers.salt, self.labels, features)
            uniform = ((hashes >> 12).view(np.int64) + 0.5) / 2**52
            sampling_keys = np.fmin(distances, _MAX_SQUARED_DISTANCE) / -np.log(uniform)
            if sampling_keys[best := sampling_keys.argmax()] > self.speed:
                self.speed, self.winner = (
                    sampling_keys[best],
                    features[:, best].tolist(),
                )

    def cells(self, model_id: int) -> Iterator[dict]:
        for cluster in np.flatnonzero(self.trades).tolist():
            *sums, distance = self.sums[:, cluster].tolist()
            totals = (self.trades[cluster], sums, distance, self.speed, self.winner)
            yield dict(
                zip(
                    PARTIAL_SUM_SCHEMA.names, (model_id, cluster, *self.labels, *totals)
                )
            )


def sum_cells(models: Sequence[Centers], batches: Batches) -> Iterator[pa.RecordBatch]:
    """Aggregate blocks into a `PARTIAL_SUM_SCHEMA` row per non-empty (model, cluster, side, symbol).

    `winner` is the trade with the highest weighted sampling key (`speed`) for that model, side and
    symbol, across all clusters.
    """
    for labels, blocks in groupby(_unpack_blocks(batches), itemgetter(0)):
        accumulators = {
            model_id: _ClusterAccumulator(centers, labels)
            for model_id, centers in enumerate(models)
            if centers.market in (None, labels[1])
        }
        with np.errstate(over="ignore", invalid="ignore"):
            for _, features in blocks:
                for acc in accumulators.values():
                    acc.add(features)
        rows = [
            row for model_id, acc in accumulators.items() for row in acc.cells(model_id)
        ]
        yield pa.RecordBatch.from_pylist(rows, PARTIAL_SUM_SCHEMA)
