"""The model as a standard Spark ML `PipelineModel`, for tools that expect one."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import (
    OneHotEncoder,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tradewatch.jobs.modelling import TrainingReport
from tradewatch.model import NUMERIC_FEATURES, FeatureSpace, Model
from tradewatch.operators.columns import aggregate
from tradewatch.operators.features import CATEGORIES, training_rows
from tradewatch.operators.scoring import score
from tradewatch.operators.training import DEFAULT_SETTINGS, TrainingSettings, trainer
from tradewatch.sources import models
from tradewatch.sources.sinks import overwrite_writer, require_replaceable
from tradewatch.workspace import cached

# MLlib caches each partition as one block of vector objects, about ten times its size in Parquet.
ROWS_PER_TASK = 250_000

_INDEX_COLUMNS = [f"{category}_index" for category in CATEGORIES]
_ONE_HOT_COLUMNS = [f"{category}_ohe" for category in CATEGORIES]
_VECTOR_INPUTS = [*NUMERIC_FEATURES, *_ONE_HOT_COLUMNS]


def build_pipeline(settings: TrainingSettings = DEFAULT_SETTINGS) -> Pipeline:
    """Build the unfitted pipeline. Its feature vectors match those of `features.encode`.

    Uses the row solver because the block solver can fail with fewer trades than clusters.
    """
    if settings.scaled:
        raise ValueError(
            "The ML pipeline has no scaling; train scaled models with `Trainer`."
        )
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=list(CATEGORIES),
                outputCols=_INDEX_COLUMNS,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=_INDEX_COLUMNS, outputCols=_ONE_HOT_COLUMNS),
            VectorAssembler(inputCols=_VECTOR_INPUTS, outputCol="features"),
            KMeans(
                predictionCol="cluster",
                k=settings.clusters,
                maxIter=settings.max_iterations,
                seed=settings.seed,
                solver="row",
            ),
        ]
    )


def pipeline_to_model(pipeline_model: PipelineModel) -> Model:
    """Extract a fitted pipeline's labels and cluster centres into a `Model` with no threshold yet.

    Also accepts external pipelines with one indexer per category, if their feature vectors match.
    """
    labels, input_columns, centers = {}, None, None
    for stage in pipeline_model.stages:
        if isinstance(stage, StringIndexerModel):
            category_columns = (
                stage.getInputCols()
                if stage.isSet("inputCols")
                else [stage.getInputCol()]
            )
            labels.update(zip(category_columns, map(tuple, stage.labelsArray)))
        elif isinstance(stage, VectorAssembler):
            input_columns = stage.getInputCols()
        elif isinstance(stage, KMeansModel):
            centers = stage.clusterCenters()
    if (
        centers is None
        or input_columns != _VECTOR_INPUTS
        or set(labels) != set(CATEGORIES)
    ):
        raise ValueError(
            f"Expected a k-means pipeline on the features {_VECTOR_INPUTS}."
        )
    return Model(FeatureSpace(labels["side"], labels["symbol"]), centers)


def transform(
    trades: DataFrame, pipeline_model: PipelineModel, model: Model
) -> DataFrame:
    """Add the pipeline's vector columns, anomaly score and flag to batch or streaming trades."""
    features_df = pipeline_model.transform(training_rows(trades)).drop("cluster")
    return score(
        features_df.withColumn("features_array", vector_to_array("features")), model
    )


def load(spark: SparkSession, path: str) -> tuple[PipelineModel, Model]:
    """Load the pipeline and model that `fit_and_save` saved at `path`."""
    return PipelineModel.load(f"{path}/pipeline"), models.load_newest(
        spark, f"{path}/model"
    )


@contextmanager
def _repartition_if_oversized(points: DataFrame) -> Iterator[DataFrame]:
    """Yield `points`, evenly repartitioned and cached if any partition exceeds `ROWS_PER_TASK`."""
    partition_sizes = aggregate(
        points.selectExpr("spark_partition_id() AS part"), ["part"], size="count(*)"
    )
    total_rows, max_partition_rows = partition_sizes.selectExpr(
        "sum(size)", "coalesce(max(size), 0)"
    ).first()
    if max_partition_rows <= ROWS_PER_TASK:
        yield points
        return
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    with cached(
        points.repartition(max(math.ceil(total_rows / ROWS_PER_TASK), parallelism))
    ) as repartitioned:
        yield repartitioned


def fit_and_save(
    trades: DataFrame, path: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> int:
    """Fit the pipeline with MLlib, save it, and return the number of training rows.

    Overwrites `<path>/pipeline` and, because a pipeline stores no threshold, `<path>/model`.
    MLlib samples initial centres per partition, so different partitioning may change the result.
    """
    require_replaceable(trades.sparkSession, f"{path}/pipeline", "{metadata,stages}")
    with trainer(trades, settings) as model_trainer:
        row_count = model_trainer.profile.trades
        with _repartition_if_oversized(model_trainer.points) as points:
            pipeline_model = build_pipeline(settings).fit(points)
        calibrated_models = model_trainer.calibrate([pipeline_to_model(pipeline_model)])
    pipeline_model.write().overwrite().save(f"{path}/pipeline")
    models.save(trades.sparkSession, calibrated_models, f"{path}/model")
    return row_count


def train(
    trades: DataFrame, path: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> TrainingReport:
    """`fit_and_save`, then replace `<path>/scored_data`. Its encodings are Spark ML vectors."""
    row_count = fit_and_save(trades, path, settings)
    pipeline_model, model = load(trades.sparkSession, path)
    scored_path = f"{path}/scored_data"
    overwrite_writer(transform(trades, pipeline_model, model), scored_path).parquet(
        scored_path
    )
    return TrainingReport(row_count, model.threshold, f"{path}/model", scored_path)
