"""Tests for k-means iterations over packed blocks, using synthetic trades."""

from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tradewatch.bounded import fetch
from tradewatch.model import FeatureSpace, Model
from tradewatch.operators import kmeans, kmeans_tasks
from tradewatch.operators.features import MODEL_INPUTS
from tradewatch.operators.training import TrainingSettings, Trainer


@pytest.fixture(scope="module")
def points(spark):
    return spark.range(60_000, numPartitions=2).selectExpr(
        "double(id % 1001) AS price",
        "id % 13 / 7 AS volume",
        "int(id % 24) AS hour_of_day",
        "int(id % 7 + 1) AS day_of_week",
        "IF(id % 10 = 0, 'sell', 'buy') AS side",
        "IF(id % 9 < 2, concat('C', id % 9), 'BTC-USD') AS symbol",
    )


def test_shared_scans_do_not_explode_trades_per_initialization(
    points, monkeypatch, capsys
):
    def explain_and_fetch(df, description):
        df.explain()
        return fetch(df, description)

    monkeypatch.setattr(kmeans, "fetch", explain_and_fetch)
    models = Trainer(points, TrainingSettings(max_iterations=2)).fit_centers([2, 3])
    plans = capsys.readouterr().out
    assert [len(model.centers) for model in models] == [2, 3]
    assert "HashAggregate" in plans and "Generate" not in plans


@pytest.mark.parametrize("batch_size", [700, 50_000])
def test_blocks_contain_all_trades_and_respect_size_limit(points, setting, batch_size):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_size))
    sizes = [
        len(block.numbers) // 32 for block in kmeans._pack_blocks(points).collect()
    ]
    assert (sum(sizes), max(sizes), len(sizes)) == (
        60_000,
        kmeans_tasks.TRADES_PER_BLOCK,
        16,
    )


def test_block_totals_and_samples_match_row_level_results(points):
    space = FeatureSpace(("buy",), ("BTC-USD", "C1"))
    tied_model = Model(
        space, [(price, 1, 0, 2, 0.5, 0.2, 0.1) for price in (100, 300, -1e200, 300)]
    )
    scaled_space = replace(
        space, means=(500.0, 1.0, 12.0, 4.0), deviations=(300, 0.5, 0, 2)
    )
    scaled_model = Model(
        scaled_space, np.random.default_rng(1).normal(size=(5, space.width))
    )
    models = [tied_model, scaled_model, replace(tied_model, symbol="C0")]
    salts = [3, 2**63 - 1, 0]
    totals, samples = kmeans._compute_totals_and_samples(
        kmeans._pack_blocks(points), models, salts
    )
    for index, (model, salt) in enumerate(zip(models, salts)):
        assigned_df = kmeans.assign_clusters(points, [model])
        [expected] = kmeans.cluster_totals(assigned_df, [model])
        assert_array_equal(totals[index].trades, expected.trades)
        assert_allclose(totals[index].sums, expected.sums, rtol=1e-9)
        assert_allclose(
            totals[index].squared_distance, expected.squared_distance, rtol=1e-9
        )
        hash_expr = f"xxhash64({salt}L, {', '.join(MODEL_INPUTS)})"
        priority_expr = f"squared_distance / -ln((shiftrightunsigned({hash_expr}, 12) + 0.5D) / {2**52}L)"
        candidates_df = assigned_df.selectExpr(
            *MODEL_INPUTS, f"{priority_expr} AS speed"
        )
        *numeric_features, side, symbol, _ = candidates_df.orderBy(
            "speed", ascending=False
        ).first()
        assert_array_equal(
            samples[index], model.space.vectors(numeric_features, [side], [symbol])[0]
        )


def test_fully_initialized_fit_samples_only_for_empty_cluster(points):
    def make_model(*prices):
        return Model(FeatureSpace((), ()), [(price, 1, 0, 2) for price in prices])

    blocks_df = kmeans._pack_blocks(points)
    initial_models = [make_model(100, 900), make_model(500), make_model(500, -1e9)]
    salts = np.random.default_rng(7).integers(2**63, size=3).tolist()
    _, expected = kmeans._compute_totals_and_samples(blocks_df, initial_models, salts)
    fits = [kmeans._Fit(model, clusters=2, moves_left=1) for model in initial_models]
    samples = [
        sample
        for _, sample in kmeans._run_iteration(
            blocks_df, fits, np.random.default_rng(7)
        )
    ]
    assert samples[0] is None
    assert_array_equal(samples[1:], [expected[1], expected[2]])


def test_hash_trades_matches_spark_xxhash64_for_any_label_length(spark):
    symbols = [("é-" + "abcdefg" * 11)[:length] for length in range(75)]
    rows = [(-0.0, 1e200, 23, 7, "buy", symbol) for symbol in symbols]
    trades_df = spark.createDataFrame(
        rows, "a double, b double, c int, d int, e string, f string"
    )
    expected = [
        hash_value % 2**64
        for [hash_value] in trades_df.selectExpr("xxhash64(5L, *)").collect()
    ]
    assert [
        kmeans_tasks.hash_trades(5, row[4:], np.vstack(row[:4]))[0] for row in rows
    ] == expected
