"""Tests for alerting and ranking on a loaded table, using synthetic scored trades."""

import pytest

from tests.comparing import assert_same_rows
from tradewatch.jobs import review

SCORED_SCHEMA = (
    "symbol string, line_id bigint, anomaly_score double, anomaly_prediction int"
)


def make_anomalies_df(spark, *id_score_pairs):
    """Build a DataFrame of anomalous trades from (line_id, anomaly_score) pairs."""
    return spark.createDataFrame(
        [("BTC-USD", *pair, 1) for pair in id_score_pairs], SCORED_SCHEMA
    )


def collect_ranking(scored_df, alerts_path):
    scored_df.createOrReplaceTempView("loaded_scores")
    ranking_df = review.review_and_rank(
        scored_df.sparkSession, "loaded_scores", str(alerts_path)
    )
    return ranking_df.select("anomaly_rank", "line_id", "alerted_in").collect()


@pytest.mark.parametrize("number", [1, 2])
def test_alerts_and_ranking_share_one_table_scan(spark, tmp_path, number):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    if number == 2:
        collect_ranking(make_anomalies_df(spark, (1, 5.0)), tmp_path)
    scored_df = make_anomalies_df(spark, (1, 5.0), (2, 7.0)).mapInArrow(
        count_rows, SCORED_SCHEMA
    )
    assert collect_ranking(scored_df, tmp_path) == [(1, 2, number), (2, 1, 1)]
    assert rows_read.value == 2


def test_writing_new_alerts_does_not_rejoin_alert_log(spark, tmp_path, written_plans):
    collect_ranking(make_anomalies_df(spark, (1, 5.0)), tmp_path)
    assert collect_ranking(make_anomalies_df(spark, (1, 5.0), (2, 7.0)), tmp_path) == [
        (1, 2, 2),
        (2, 1, 1),
    ]
    assert "Join" not in written_plans[-1]


def test_concurrent_review_does_not_duplicate_alerts(spark, tmp_path):
    scored_df = make_anomalies_df(spark, (1, 5.0))
    alerts_path = str(tmp_path)
    collect_ranking(scored_df, tmp_path)
    review.review(
        spark, "loaded_scores", alerts_path, candidates=scored_df, known_reviews=0
    )
    assert review.read_alerts(spark, alerts_path).count() == 1


def test_null_and_duplicate_ids_are_all_ranked(spark, tmp_path):
    initial_scores = [(1, 9.0), (1, 9.0), (None, 8.0), (None, 8.0)]
    initial_ranking = [(1, 1, 1), (2, 1, 1), (3, None, None), (4, None, None)]
    assert (
        collect_ranking(make_anomalies_df(spark, *initial_scores), tmp_path)
        == initial_ranking
    )
    scored_df = make_anomalies_df(
        spark, *initial_scores, (1, 7.0), (2, 6.0), (2, 6.0), (3, None)
    )
    for _ in range(2):
        assert collect_ranking(scored_df, tmp_path) == [
            *initial_ranking,
            (5, 1, 1),
            (6, 2, 2),
            (7, 2, 2),
            (8, 3, 2),
        ]

    alerts_df = review.read_alerts(spark, str(tmp_path))
    assert alerts_df.columns == [*scored_df.columns, "alerted_in"]
    expected_alerts = [(1, 1), (2, 2), (3, 2), (None, 1), (None, 2), (None, 3)]
    assert_same_rows(alerts_df.select("line_id", "alerted_in"), expected_alerts)


def test_review_number_increments_without_watched_anomalies(spark, tmp_path):
    non_alerting_rows = [
        (None, 1, 9.0, 1),
        ("btc-usd", 2, 9.0, 1),
        ("BTC-USD", 3, None, None),
    ]
    assert collect_ranking(make_anomalies_df(spark), tmp_path) == []
    assert (
        collect_ranking(
            spark.createDataFrame(non_alerting_rows, SCORED_SCHEMA), tmp_path
        )
        == []
    )
    assert collect_ranking(make_anomalies_df(spark, (1, 5.0)), tmp_path) == [(1, 1, 3)]
