from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from tests.brute_force import assert_approx_quantile, assert_converged, distances
from tests.builders import CLEAN_TRADE, SIMPLE_MODEL, at
from tradewatch.model import FeatureSpace, Model
from tradewatch.operators import diagnostics, kmeans
from tradewatch.operators.features import Profile
from tradewatch.operators.scoring import filter_anomalies, score
from tradewatch.operators.training import NoTradesError, TrainingSettings, trainer
from tradewatch.plans import inputs
from tradewatch.sources import models


def to_sorted_pandas(df, sort_key):
    return df.toArrow().to_pandas().sort_values(sort_key, ignore_index=True)


def check_fit(scored, vectors, training_rows=slice(None), gain=0.01) -> float:
    """Assert that vectors, clusters, scores and flags are consistent, and return the training cost."""
    assert_allclose(np.stack(scored.features_array), vectors, rtol=1e-9, atol=1e-12)
    centers = scored.groupby("cluster").center.first()
    assert list(centers.index) == list(
        range(min(5, len(np.unique(vectors[training_rows], axis=0))))
    )
    center_distances = distances(vectors, centers)
    assert_array_equal(scored.cluster, center_distances.argmin(axis=1))
    assert_allclose(
        scored.anomaly_score, center_distances.min(axis=1), rtol=1e-9, atol=1e-9
    )
    scores = scored.anomaly_score[training_rows]
    flags = scored.anomaly_prediction[training_rows]
    threshold = scores[flags == 1].min()
    assert_approx_quantile(threshold, scores, 0.99, 1e-4)
    assert_array_equal(scored.anomaly_prediction, scored.anomaly_score >= threshold)
    return assert_converged(vectors[training_rows], centers, gain)


def check_cluster_sizes(clusters, vectors):
    center_distances = distances(vectors, clusters.center)
    assignments = center_distances.argmin(axis=1)
    num_clusters = len(clusters)
    assert list(clusters.cluster) == list(range(num_clusters))
    assert_array_equal(
        clusters.trades, np.bincount(assignments, minlength=num_clusters)
    )
    costs = np.bincount(assignments, center_distances.min(axis=1) ** 2, num_clusters)
    assert_allclose(clusters.squared_distance, costs, rtol=1e-9, atol=1e-9)


def make_trades_df(spark, prices):
    rows = [(n, "BTC-USD", "buy", price, 1.0, at(0)) for n, price in enumerate(prices)]
    return spark.createDataFrame(rows, CLEAN_TRADE)


@pytest.mark.parametrize("scaled", [False, True])
def test_cluster_count_is_capped_by_distinct_vectors(spark, scaled):
    prices = [0.1] * 700 + [0.7] * 300 + [None, float("nan"), float("inf")]
    with trainer(
        make_trades_df(spark, prices), TrainingSettings(scaled=scaled)
    ) as model_trainer:
        model = model_trainer.fit()
    assert model_trainer.profile.trades == 1000
    assert len(model.centers) == 2
    assert model.threshold == 0


def test_empty_and_missing_clusters_are_reseeded_from_rare_vectors(spark):
    initial_model = Model(FeatureSpace((), ()), [(5, 1, 0, 2), (-1e9, 1, 0, 2)])
    with trainer(make_trades_df(spark, [5.0] * 500 + [5.001, 5.003])) as model_trainer:
        [model] = kmeans.fit_models(model_trainer.points, [initial_model], [3])
    assert [center[0] for center in model.centers] == pytest.approx(
        [5, 5.001, 5.003], rel=1e-12
    )


def test_constant_feature_has_exactly_zero_variance(spark):
    rows = [(n, f"C{n % 3}", "buy", 0.1, 0.7, at(0)) for n in range(999)]
    trades_df = spark.createDataFrame(rows, CLEAN_TRADE)
    assert Profile.of(trades_df).space(scaled=True).deviations == (0, 0, 0, 0)
    stats_df = diagnostics.feature_statistics(trades_df.where("symbol = 'C0'"))
    assert to_sorted_pandas(stats_df, "slot").variance_share.isna().all()


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_extreme_price_outlier_gets_its_own_cluster(spark):
    with trainer(
        make_trades_df(spark, [*map(float, range(1, 200)), 1e200])
    ) as model_trainer:
        model = model_trainer.fit()
    assert len(model.centers) == 5 and model.centers[-1][0] == 1e200


def test_fit_raises_without_valid_trades(spark):
    with trainer(make_trades_df(spark, [None])) as model_trainer, pytest.raises(
        NoTradesError
    ):
        model_trainer.fit()


def test_models_round_trip_and_older_versions_are_retained(spark, tmp_path):
    path = str(tmp_path / "models")
    space = FeatureSpace(("sell",), (), (0.1, 0.2, 0.3, 0.4), (1.0, 0.0, 3.0, 1 / 3))
    scaled_model = Model(space, [(0.1 + 0.2, -1e-9, 3, 4, 1)], 2.5, symbol="ETH-USD")
    added_models = [
        models.add(spark, model, path) for model in (SIMPLE_MODEL, scaled_model)
    ]
    assert models.load_all(spark, path) == added_models
    assert replace(models.load_newest(spark, path), saved_at_us=None) == replace(
        scaled_model, model_id=2
    )
    assert models.save(spark, [scaled_model], path) == models.load_all(spark, path)


@pytest.mark.parametrize("scaled", [False, True])
def test_centers_and_flags_are_independent_of_partitioning(spark, scaled):
    def noise_expr(salt):
        return f"((pmod(xxhash64(id, {salt}), 1000000) + 1) / 1000001)"

    results = []
    for num_partitions in (1, 4, 8):
        trades_df = (
            spark.range(60_000)
            .repartition(num_partitions, "id")
            .selectExpr(
                "id",
                "concat('C', id % 3) AS symbol",
                "IF(id % 7 < 3, 'buy', 'sell') AS side",
                f"pow(30, id % 3) * (1 + {noise_expr(1)}) AS price",
                f"pow({noise_expr(2)}, -0.6) AS volume",
                "timestamp_seconds(id * 17) AS ts",
            )
        )
        with trainer(
            trades_df, TrainingSettings(scaled=scaled, quantile_error=0)
        ) as model_trainer:
            model = model_trainer.fit()
        anomaly_ids = {
            row.id for row in filter_anomalies(score(trades_df, model)).collect()
        }
        results.append((model.centers, anomaly_ids))
    for centers, anomaly_ids in results[1:]:
        assert_allclose(centers, results[0][0], rtol=1e-9, atol=1e-9)
        assert anomaly_ids == results[0][1] and len(anomaly_ids) == 601


def test_selects_initialization_with_lowest_total_cost(spark):
    def init_model(*prices):
        return Model(FeatureSpace((), ()), [(price, 1, 0, 2) for price in prices])

    with trainer(make_trades_df(spark, [1.0, 3.0, 50.0, 90.0] * 20)) as model_trainer:
        [model] = kmeans.fit_models(
            model_trainer.points, [init_model(1, 3, 70), init_model(2, 50, 90)], [3, 3]
        )
    assert [center[0] for center in model.centers] == [2, 50, 90]


def test_reloaded_per_symbol_models_score_only_their_own_symbol(
    spark, sample_dir, tmp_path
):
    trades_df = inputs.trades(spark, sample_dir)
    with trainer(
        trades_df.where("symbol != 'SOL-USD'"), TrainingSettings(2, starts=1)
    ) as model_trainer:
        models.save(spark, model_trainer.fit_per_symbol(), str(tmp_path))
    scored_df = score(trades_df, *models.load_active(spark, str(tmp_path)))
    anomaly_rates = dict(
        scored_df.groupBy("symbol").avg("anomaly_prediction").collect()
    )
    assert anomaly_rates.pop("SOL-USD") is None
    assert list(anomaly_rates.values()) == pytest.approx([0.01] * 4, abs=0.002)


def test_model_stays_readable_during_concurrent_overwrite(spark, tmp_path):
    path, loaded_ids = str(tmp_path / "models"), []
    models.save(spark, [SIMPLE_MODEL], path)
    with ThreadPoolExecutor(1) as pool:
        save_future = pool.submit(
            lambda: [models.save(spark, [SIMPLE_MODEL], path) for _ in range(5)]
        )
        while not save_future.done():
            loaded_ids.append(models.load_newest(spark, path).model_id)
    assert [saved[0].model_id for saved in save_future.result()] == [2, 3, 4, 5, 6]
    assert loaded_ids == sorted(loaded_ids)
    assert [model.model_id for model in models.load_all(spark, path)] == [6]
