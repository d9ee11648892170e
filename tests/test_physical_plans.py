"""Tests for the physical plan properties that determine scalability."""

import re

import pytest

from tradewatch.operators.market_context import prior_sums
from tradewatch.plans import inputs, named_queries


@pytest.fixture
def plan_of(spark, awkward_dir, capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(name):
        result_df = named_queries()[name](spark, awkward_dir)
        capsys.readouterr()
        result_df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["score_saved_model", "explain_anomalies", "enrich_with_products"]
)
def test_scoring_uses_one_scan_without_shuffle_or_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert not re.search(r"Exchange (hash|range|Single)|Python|InArrow", plan)
    assert re.search(r"PushedFilters: \[.*In\(side.*In\(symbol", plan)
    assert "landed_at" not in plan


def test_filters_do_not_repeat_parsing_or_scoring(plan_of):
    plan = plan_of("top_anomalies_per_day")
    assert len(re.findall(r"try_cast\(price", plan)) == 1
    assert not re.search(r"Filter .*(RLIKE|pow\()", plan)


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("top_anomalies_per_day"))


def test_frame_json_is_parsed_once(plan_of):
    assert plan_of("feed_silences").count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    [
        "anomalies_during_notices",
        "anomaly_market_context",
        "cluster_drift_daily",
        "cluster_silhouette",
        "consumer_lag",
        "enrich_with_quotes",
    ],
)
def test_plan_has_no_keyless_joins_or_unpartitioned_windows(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def test_quote_enrichment_reuses_materialized_quotes(plan_of):
    assert "index_quotes" not in plan_of("enrich_with_quotes")


def test_market_context_prunes_with_semi_join_when_broadcast_is_disabled(
    spark, awkward_dir, setting, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    prior_sums(inputs.scored_trades(spark, awkward_dir), lookback=300).explain()
    assert re.search("SortMergeJoin .* LeftSemi", capsys.readouterr().out)


def test_candles_do_not_sort_the_trades(plan_of):
    assert "Sort" not in plan_of("symbol_candles")
