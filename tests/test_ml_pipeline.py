from collections import Counter

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer

from tests.builders import CLEAN_TRADE, at
from tests.comparing import assert_same_rows
from tradewatch.jobs import ml_pipeline
from tradewatch.operators.features import CATEGORIES, training_rows
from tradewatch.operators.validation import clean
from tradewatch.plans import inputs
from tradewatch.sources.sinks import file_sink
from tradewatch.streaming import run


@pytest.fixture(scope="module")
def trades(spark, awkward_dir):
    return training_rows(inputs.trades(spark, awkward_dir))


@pytest.fixture(scope="module")
def fitted_elsewhere(trades):
    """Fit a pipeline with one indexer per categorical column, holding out one symbol."""
    indexers = [
        StringIndexer(inputCol=name, outputCol=f"{name}_index", handleInvalid="keep")
        for name in CATEGORIES
    ]
    stages = indexers + ml_pipeline.build_pipeline().getStages()[1:]
    return Pipeline(stages=stages).fit(trades.filter("symbol != 'SOL-USD'"))


def test_imported_pipeline_matches_mllib_cluster_assignments_on_stream(
    spark, awkward_dir, trades, fitted_elsewhere, tmp_path
):
    stream_df = clean(inputs.raw_trade_stream(spark, awkward_dir))
    scored_df = ml_pipeline.transform(
        stream_df, fitted_elsewhere, ml_pipeline.pipeline_to_model(fitted_elsewhere)
    )
    run(file_sink(scored_df, f"{tmp_path}/scored", f"{tmp_path}/progress"))
    expected = fitted_elsewhere.transform(trades).select("line_id", "cluster").collect()
    actual_df = spark.read.parquet(f"{tmp_path}/scored").select("line_id", "cluster")
    assert_same_rows(actual_df, [tuple(row) for row in expected])


def test_single_trade_produces_single_center(spark):
    trade_df = spark.createDataFrame(
        [(1, "ADA-USD", "sell", 0.1, 0.7, at(0))], CLEAN_TRADE
    )
    model = ml_pipeline.pipeline_to_model(
        ml_pipeline.build_pipeline().fit(training_rows(trade_df).coalesce(1))
    )
    assert model.centers == ((0.1, 0.7, 0, 2, 1, 1),)


def test_pipeline_without_kmeans_stage_is_rejected(fitted_elsewhere):
    with pytest.raises(ValueError, match="k-means pipeline"):
        ml_pipeline.pipeline_to_model(PipelineModel(fitted_elsewhere.stages[:-1]))


@pytest.mark.parametrize("splits", [1, 40])
def test_mllib_receives_all_trades_in_partitions_of_bounded_size(
    spark, tmp_path, monkeypatch, splits
):
    original_fit, training_rows = KMeans.fit, []

    def fit_spy(estimator, features_df):
        training_rows.extend(
            features_df.selectExpr("spark_partition_id() AS part", "price").collect()
        )
        return original_fit(estimator, features_df)

    monkeypatch.setattr(KMeans, "fit", fit_spy)
    monkeypatch.setattr(ml_pipeline, "ROWS_PER_TASK", 100, raising=False)
    # Synthetic trades, skewed so that all rows are in the first input partition.
    ids_df = spark.range(2000 * splits, numPartitions=splits).filter("id < 2000")
    skewed_df = ids_df.selectExpr(
        "'BTC-USD' AS symbol",
        "'buy' AS side",
        "double(id) AS price",
        "1D AS volume",
        "timestamp_seconds(id) AS ts",
    )
    assert ml_pipeline.fit_and_save(skewed_df, str(tmp_path / "model")) == 2000
    assert sorted(row.price for row in training_rows) == list(range(2000))
    assert max(Counter(row.part for row in training_rows).values()) <= 100
