import numpy as np
import pandas as pd
import pytest
from tradewatch.operators import quantiles
from tradewatch.plans import quality


@pytest.mark.parametrize(
    ("quantile", "near"),
    [(0.99, None), (0.07, None), (0.99, (2.5, 99.0)), (0.5, (4.0, 4.0))],
)
def test_exact_quantiles_match_sort_based_reference(spark, monkeypatch, quantile, near):
    monkeypatch.setattr(quantiles, "BINS", 16)
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.lognormal(0, 9, 3000),
        "crowded": 1 + rng.integers(0, 900, 3000) * np.finfo(float).eps,
        "signed": np.append(rng.normal(0, 5, 1000), [0.0] * 300),
        "equal": np.full(700, 2.5),
        "extreme": np.array([5e-324, 1.7e308, np.inf, -np.inf]),
        "hundred": np.arange(1.0, 101),
        "it's one": np.array([4.0]),
    }
    input_pdf = pd.concat(
        pd.DataFrame({"g": g, "v": values}) for g, values in groups.items()
    )
    actual = quantiles.exact_quantiles(
        spark.createDataFrame(input_pdf), "v", quantile, "g", near
    )
    ranks = {
        g: -(-int(quantile * 100 + 0.5) * len(values) // 100)
        for g, values in groups.items()
    }
    assert actual == {g: np.sort(values)[ranks[g] - 1] for g, values in groups.items()}
