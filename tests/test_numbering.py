"""Tests for global row numbering across partitions."""

from tradewatch.operators.numbering import with_global_row_number


def lose_shuffle_output(spark):
    """Unregister all shuffle output to simulate the loss of every executor."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_unmaterialized_row_numbers_are_stable_after_shuffle_output_loss(
    spark, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(20_000).selectExpr("id * 7 % 20000 + 1 AS key")
    numbered_df = with_global_row_number(df, "place", "key", keep=None)
    lose_shuffle_output(spark)
    assert numbered_df.collect() == [(n, n) for n in range(1, 20_001)]
