"""Operators that split skewed groups must return the same rows for any number of splits."""

import pytest

from tests.builders import CLEAN_TRADE, at
from tests.comparing import assert_same_rows, collect_rows
from tradewatch import bounded
from tradewatch.operators import market_context, ranking
from tradewatch.plans import named_queries


def test_fetch_over_limit_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        bounded.fetch(spark.range(4), "things", limit=3)


def test_ranks_are_consecutive_across_partitions_and_ties(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    scored_df = spark.range(6000).selectExpr(
        "id",
        "double(IF(id % 2 = 0, 50, id % 101)) AS anomaly_score",
        "1 AS anomaly_prediction",
    )
    rows = collect_rows(
        ranking.rank_anomalies(scored_df, "id").selectExpr(
            "*", "spark_partition_id() AS task"
        )
    )
    assert [row["anomaly_rank"] for row in rows] == list(range(1, 6001))
    assert rows == sorted(rows, key=lambda row: (-row["anomaly_score"], row["id"]))
    assert len({row["task"] for row in rows if row["anomaly_score"] == 50}) > 2
    rows_without_tiebreaker = collect_rows(ranking.rank_anomalies(scored_df))
    for column in ("anomaly_rank", "anomaly_score"):
        assert [row[column] for row in rows_without_tiebreaker] == [
            row[column] for row in rows
        ]


def test_large_volume_outside_lookback_window_causes_no_precision_loss(spark):
    volumes = {99.999999: 1e18, 100: 1e-8, 250: 2e-8, 399.999999: 4e-8, 400: 1e18}
    rows = [
        (n, "BTC-USD", "buy", 5.0, v, at(s)) for n, (s, v) in enumerate(volumes.items())
    ]
    scored_df = spark.createDataFrame(rows, CLEAN_TRADE).selectExpr(
        "*", "int(line_id IN (0, 4)) AS anomaly_prediction"
    )
    context_df = market_context.with_market_context(scored_df)
    actual_df = context_df.selectExpr(
        "line_id", "prior_trades", "prior_volume * 1e8", "prior_price"
    )
    assert_same_rows(actual_df, [(0, 0, 0.0, None), (4, 3, 7.0, 5.0)])
