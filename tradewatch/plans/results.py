"""Output schema handling for queries that depend on a newly fitted model."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradewatch.operators.training import NoTradesError

Query = Callable[[SparkSession, str], DataFrame]


def with_output_schema(*column_defs: str) -> Callable[[Query], Query]:
    """Project a query onto the DDL `column_defs`, returning no rows if there is no training data."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            schema = StructType.fromDDL(", ".join(column_defs))
            try:
                return query(spark, data_dir).selectExpr(*schema.names)
            except NoTradesError:
                return spark.createDataFrame([], schema)

        return wrapper

    return decorator
