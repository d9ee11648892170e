"""Tests on small synthetic inputs with hand-computed expected results."""

from tests.builders import (
    CLEAN_TRADE,
    DAY,
    HOUR,
    SIMPLE_MODEL,
    at,
    record,
    build_input_table,
    ticker,
)
from tests.comparing import assert_same_rows
from tradewatch.operators import analytics, diagnostics, evaluation, frames, offsets
from tradewatch.operators.scoring import score


def test_alerts_only_when_anomaly_rate_more_than_triples(spark):
    flags = {0: [1, 0, 0, 0, 0, 0], 1: [1, 0], 24: [1], 25: [1], 50: [1]}
    rows = [
        ("A", at(hour * HOUR + 5), 1.0, flag) for hour in flags for flag in flags[hour]
    ]
    schema = "symbol string, ts timestamp, anomaly_score double, anomaly_prediction int"
    assert_same_rows(
        analytics.rate_alerts(spark.createDataFrame(rows, schema)),
        [
            ("A", at(0), 6, 1, 0, 0, False),
            ("A", at(HOUR), 2, 1, 6, 1, False),
            ("A", at(24 * HOUR), 1, 1, 8, 2, True),
            ("A", at(25 * HOUR), 1, 1, 3, 2, False),
            ("A", at(50 * HOUR), 1, 1, 0, 0, False),
        ],
    )


def test_finds_ticker_gaps_over_ten_minutes_per_product(spark):
    payloads = {0: ticker(), 600: ticker(), 1200.5: ticker(price="?"), 9000: ticker()}
    payloads |= {
        900: ticker(type="heartbeat"),
        5000: ticker(product_id="ETH-USD"),
        6000: "{",
    }
    rows = [
        (n, 1, at(second), payload)
        for n, (second, payload) in enumerate(payloads.items())
    ]
    assert_same_rows(
        frames.find_ticker_gaps(
            spark.createDataFrame(build_input_table("ticker_frames", rows))
        ),
        [
            ("BTC-USD", at(600), at(1200.5), 600.5),
            ("BTC-USD", at(1200.5), at(9000), 7799.5),
        ],
    )


def test_candle_open_and_close_are_ordered_by_timestamp_then_line_id(spark):
    trades = [
        (2**63 - 1, 5.0, 0),
        (7, 6.0, 0),
        (-(2**63), 9.0, 1e-6),
        (1, 2.0, 59),
        (2, 3.0, 59),
    ]
    rows = [
        (n, "A", "buy", price, 1.5, at(second))
        for n, price, second in [*trades, (0, 4.0, 60)]
    ]
    scored_df = spark.createDataFrame(rows, CLEAN_TRADE).selectExpr(
        "*", "int(price > 5) AS anomaly_prediction"
    )
    assert_same_rows(
        analytics.build_candles(scored_df),
        [
            ("A", at(0), 6.0, 9.0, 2.0, 3.0, 7.5, 5, 2),
            ("A", at(60), 4.0, 4.0, 4.0, 4.0, 1.5, 1, 0),
        ],
    )


def test_consumer_lag_uses_latest_commit_even_after_offset_rewind(spark):
    records = [
        record(10, "a"),
        record(15, "bbb", 0, 9),
        record(40, None, 0, 7),
        record(3, "c", 1),
    ]
    commits = [(1, "g", 0, 41, at(0)), (2, "g", 0, 11, at(0)), (3, "h", 1, 4, at(0))]
    lag_df = offsets.compute_consumer_lag(
        spark.createDataFrame(build_input_table("topic_records", records)),
        spark.createDataFrame(build_input_table("offset_commits", commits)),
    )
    zero_lag = [("g", 1, None), ("h", 0, None), ("h", 1, 4)]
    assert_same_rows(
        lag_df, [("g", 0, 11, 2, 3, at(7)), *((*r, 0, 0, None) for r in zero_lag)]
    )


def test_drift_compares_each_day_with_all_previous_days(spark):
    clusters = {0: [0, 0, 0, 1], 1: [1, 1], 3: [0]}
    rows = [
        (at(day * DAY), c, 2.0 + 4 * c, c) for day in clusters for c in clusters[day]
    ]
    schema = "ts timestamp, cluster int, anomaly_score double, anomaly_prediction int"
    assert_same_rows(
        diagnostics.daily_drift(spark.createDataFrame(rows, schema), SIMPLE_MODEL),
        [
            (at(0).date(), 4, 3.0, 0.25, [0.75, 0.25], None),
            (at(DAY).date(), 2, 6.0, 1.0, [0.0, 1.0], 0.75),
            (at(3 * DAY).date(), 1, 2.0, 0.0, [1.0, 0.0], 0.5),
        ],
    )


def test_explain_returns_feature_contributions(spark):
    rows = [
        (1, "ETH-USD", "sell", 102.0, 5.0, at(DAY + 5 * HOUR)),
        (2, "BTC-USD", "buy", 997.0, 4.0, at(0)),
        (3, "BTC-USD", "buy", 100.0, 1.0, at(0)),
    ]
    scored_df = score(spark.createDataFrame(rows, CLEAN_TRADE), SIMPLE_MODEL)
    assert_same_rows(
        diagnostics.explain(scored_df, SIMPLE_MODEL).select(
            "line_id", "shares", "main_feature"
        ),
        [
            (1, [4 / 50, 16 / 50, 25 / 50, 1 / 50, 2 / 50, 2 / 50], "hour_of_day"),
            (2, [0.5, 0.5, 0.0, 0.0, 0.0, 0.0], "price"),
            (3, [0.0] * 6, None),
        ],
    )


def test_evaluation_metrics_use_only_trades_with_quotes(spark):
    trades = [
        ("A", 9.0, 1, 2.0),
        ("A", 5.0, 0, 0.5),
        ("A", 5.0, 1, 1.1),
        ("A", 1.0, 0, 0.9),
    ]
    trades += [("A", 9.0, 1, None), ("B", 7.0, 0, 1.0), ("C", 1.0, 1, None)]
    trades_df = spark.createDataFrame(
        [(n, *trade) for n, trade in enumerate(trades)],
        ["line_id", "symbol", "anomaly_score", "anomaly_prediction", "price_ratio"],
    )
    assert_same_rows(
        evaluation.evaluate(trades_df),
        [
            ("A", 5, 4, 2, 2, 1, 0.5, 0.5, 3.5 / 4),
            ("B", 1, 1, 0, 0, 0, None, None, None),
            ("C", 1, 0, 0, 0, 0, None, None, None),
            ("ALL", 7, 5, 2, 2, 1, 0.5, 0.5, 4.5 / 6),
        ],
    )
