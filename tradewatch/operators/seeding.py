"""K-means initialisation. Initial centres are means over the full dataset, without sampling.

If an initial model has too few centres, `kmeans.fit_models` draws the rest from all trades, using
a different draw for each initialisation.
"""

import numpy as np

from tradewatch.model import FeatureSpace, Model
from tradewatch.operators.features import Profile


def _mean_vector(
    profile: Profile, space: FeatureSpace, symbol: str | None
) -> np.ndarray:
    """Return the mean feature vector for `symbol`, or for all trades if it is None."""
    groups = {
        key: group for key, group in profile.groups.items() if symbol in (None, key[1])
    }
    vectors = space.vectors([group.means for group in groups.values()], *zip(*groups))
    trade_counts = [group.trades for group in groups.values()]
    return vectors[0] + np.average(vectors - vectors[0], axis=0, weights=trade_counts)


def starts(
    profile: Profile,
    space: FeatureSpace,
    num_clusters: int,
    count: int,
    symbol: str | None = None,
) -> list[Model]:
    """Return `count` initial models, either global or for a single `symbol`.

    Each has one centre, at the mean. Given enough clusters, the first global model instead has a
    centre at each symbol's mean, so the fit is never worse than clustering by symbol.
    """
    initial_models = [
        Model(space, [_mean_vector(profile, space, symbol)], symbol=symbol)
    ] * count
    symbols = profile.labels("symbol")
    if symbol is None and len(symbols) <= num_clusters:
        initial_models[0] = Model(
            space, [_mean_vector(profile, space, label) for label in symbols]
        )
    return initial_models
