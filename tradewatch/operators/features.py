"""Feature engineering for clean trades: time features, category indexing and one-hot encoding."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tradewatch.bounded import fetch
from tradewatch.functions.clock import day_of_week, hour_of_day
from tradewatch.functions.literals import number, label_index
from tradewatch.functions.moments import mean, variance
from tradewatch.model import NUMERIC_FEATURES, FeatureSpace
from tradewatch.operators.columns import aggregate, alias_columns

CATEGORIES = ("side", "symbol")
MODEL_INPUTS = (*NUMERIC_FEATURES, *CATEGORIES)
MAX_LABEL_PAIRS = 10_000


def with_time_features(trades: DataFrame) -> DataFrame:
    """Add the UTC `hour_of_day` and `day_of_week` of `ts`, unless both columns already exist."""
    if {"hour_of_day", "day_of_week"} <= set(trades.columns):
        return trades
    return trades.selectExpr(
        "*",
        f"{hour_of_day('ts')} AS hour_of_day",
        f"{day_of_week('ts')} AS day_of_week",
    )


def training_rows(trades: DataFrame) -> DataFrame:
    """Drop trades with null, NaN or infinite model inputs and add the time features."""
    valid_trades = trades.filter(
        "abs(price) < double('inf') AND abs(volume) < double('inf') "
        "AND ts IS NOT NULL AND side IS NOT NULL AND symbol IS NOT NULL"
    )
    return with_time_features(valid_trades)


def encode(trades: DataFrame, space: FeatureSpace) -> DataFrame:
    """Index and one-hot encode side and symbol, and assemble `features_array`.

    A null or unseen label gets the index after the last known label and an all-zero encoding.
    """
    indexed = with_time_features(trades).selectExpr(
        "*",
        *(
            f"double({label_index(c, space.labels(c))}) AS {c}_index"
            for c in CATEGORIES
        ),
    )
    one_hot = {
        c: [f"double({c}_index = {slot})" for slot in range(len(space.labels(c)))]
        for c in CATEGORIES
    }
    numeric = [f"double({name})" for name in NUMERIC_FEATURES]
    if space.is_scaled:
        numeric = [
            f"({expr} - {number(offset)}) * {number(scale)}" if scale else "0D"
            for expr, offset, scale in zip(numeric, *space.scaling())
        ]
    return indexed.selectExpr(
        "*",
        *(
            f"CAST(array({', '.join(one_hot[c])}) AS array<double>) AS {c}_ohe"
            for c in CATEGORIES
        ),
        f"array({', '.join(numeric + one_hot['side'] + one_hot['symbol'])}) AS features_array",
    )


@dataclass(frozen=True)
class Moments:
    """A group's trade count and the means and population variances of its numeric features."""

    trades: int
    means: np.ndarray
    variances: np.ndarray

    @staticmethod
    def pooled(groups: Sequence["Moments"]) -> "Moments":
        """Combine per-group moments into overall moments."""
        sizes = [group.trades for group in groups]
        offset = groups[0].means
        means = offset + np.average(
            [group.means - offset for group in groups], axis=0, weights=sizes
        )
        second_moments = [
            group.variances + (group.means - means) ** 2 for group in groups
        ]
        return Moments(
            sum(sizes), means, np.average(second_moments, axis=0, weights=sizes)
        )


@dataclass(frozen=True)
class Profile:
    """The moments of the training trades for each (side, symbol) pair."""

    groups: dict[tuple[str, str], Moments]

    @staticmethod
    def of(trades: DataFrame) -> "Profile":
        """Profile `trades` in a single pass."""
        moments = aggregate(
            with_time_features(trades),
            CATEGORIES,
            trades="count(*)",
            means=f"array({', '.join(map(mean, NUMERIC_FEATURES))})",
            variances=f"array({', '.join(map(variance, NUMERIC_FEATURES))})",
        )
        rows = sorted(fetch(moments, "pairs of side and symbol", MAX_LABEL_PAIRS))
        return Profile(
            {
                (row.side, row.symbol): Moments(
                    row.trades, np.array(row.means), np.array(row.variances)
                )
                for row in rows
            }
        )

    @property
    def trades(self) -> int:
        return sum(group.trades for group in self.groups.values())

    def labels(self, category: str) -> tuple[str, ...]:
        """Return the labels of `category` by descending frequency, breaking ties alphabetically."""
        counts = Counter()
        for pair, group in self.groups.items():
            counts[pair[CATEGORIES.index(category)]] += group.trades
        return tuple(sorted(counts, key=lambda label: (-counts[label], label)))

    def space(self, scaled: bool = False) -> FeatureSpace:
        """Build the feature space, standardized by sample standard deviation if `scaled`."""
        labels = [self.labels(category) for category in CATEGORIES]
        if not scaled or not self.groups:
            return FeatureSpace(*labels)
        overall = Moments.pooled(list(self.groups.values()))
        stddevs = np.sqrt(
            overall.variances * overall.trades / max(overall.trades - 1, 1)
        )
        return FeatureSpace(
            *labels, tuple(overall.means.tolist()), tuple(stddevs.tolist())
        )


def build_label_indexes(trades: DataFrame) -> DataFrame:
    """Index sides and symbols from 0 by descending frequency, breaking ties alphabetically."""
    counts = trades.groupingSets([["side"], ["symbol"]], *CATEGORIES).agg(
        *alias_columns(
            feature="IF(grouping(side) = 0, 'side', 'symbol')", trades="count(*)"
        )
    )
    label_counts = counts.selectExpr(
        "feature", "coalesce(side, symbol) AS label", "trades"
    )
    return label_counts.selectExpr(
        "feature",
        "label",
        "row_number() OVER (PARTITION BY feature ORDER BY trades DESC, label) - 1 AS label_index",
        "trades",
    )
