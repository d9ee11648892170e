"""End-to-end CLI tests on a synthetic feed with eleven injected anomalies."""

import numpy as np
import pytest

from tests.brute_force import assert_approx_quantile, assert_converged, distances
from tests.builders import (
    SIMPLE_MODEL,
    append_stream_file,
    message,
    record,
    ticker,
    write_files,
)
from tests.comparing import collect_rows, run_sql
from tradewatch import defaults
from tradewatch.cli import main
from tradewatch.plans import feed, inputs, named_queries
from tradewatch.plans.sql import duckdb_sql
from tradewatch.sources import limits, storage, zones
from tradewatch.sources.models import add, load_all
from tradewatch.streaming import live_scoring

PLANTED_PRICES = [100.0 + 10 * n for n in range(11)]


@pytest.fixture
def capture(tmp_path):
    frames = [
        ticker(
            product_id=defaults.SYMBOLS[n % 5],
            price=str(10_000 * (n % 5 + 1) + n % 7),
            last_size=PLANTED_PRICES[n] if n < len(PLANTED_PRICES) else 1,
        )
        for n in range(1000)
    ]
    return write_files(
        tmp_path / "feed", {"capture.txt": "\n".join([*frames, "pong"]).encode()}
    )


def test_individual_stages_detect_injected_anomalies(spark, capture, tmp_path, capsys):
    topic, raw, clean, models, scored = (str(tmp_path / name) for name in "abcde")
    main(
        [
            "normalize",
            capture,
            topic,
            f"{tmp_path}/publishing",
            "--frame-format",
            "text",
        ]
    )
    main(["land", topic, raw, f"{tmp_path}/landing"])
    main(["clean", raw, clean])
    main(["train", clean, models, "--quantile-error", "0"])
    main(["score", clean, f"{models}/model", scored])
    main(["load", f"{models}/scored_data", "planted"])
    stdout = capsys.readouterr().out
    for metric in ("clean_rows", "training_rows", "loaded_rows"):
        assert f"{metric}=1000" in stdout
    for source in ("planted", "planted_stage", f"parquet.`{scored}`"):
        flagged_df = spark.sql(
            f"SELECT volume FROM {source} WHERE anomaly_prediction = 1"
        )
        assert sorted(row.volume for row in flagged_df.collect()) == PLANTED_PRICES


def test_review_ranks_table_and_alerts_once_per_anomaly(spark, tmp_path, monkeypatch):
    def append_rows(*rows):
        schema = (
            "line_id long, symbol string, anomaly_score double, anomaly_prediction int"
        )
        spark.createDataFrame(rows, schema).write.mode("append").saveAsTable("reviewed")

    def run_ranking(name, *args):
        main([*args, "--symbols", "BTC-USD", "--output", f"{tmp_path}/{name}"])
        return (
            spark.read.parquet(f"{tmp_path}/{name}").orderBy("anomaly_rank").collect()
        )

    def raise_os_error(*args):
        raise OSError("connection lost")

    review_args = ("review", "reviewed", f"{tmp_path}/alerts")
    append_rows((1, "BTC-USD", 5.0, 1), (2, "ETH-USD", 9.0, 1), (3, "BTC-USD", 0.5, 0))
    assert [row.line_id for row in run_ranking("first", *review_args)] == [1]
    append_rows((4, "BTC-USD", 7.0, 1))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(storage, "move", raise_os_error)
        run_ranking("interrupted", *review_args)
    for name in ("second", "unchanged"):
        assert [(r.line_id, r.alerted_in) for r in run_ranking(name, *review_args)] == [
            (4, 2),
            (1, 1),
        ]
    assert [row.line_id for row in run_ranking("plain", "rank", "reviewed")] == [4, 1]


def test_catch_up_reduces_lag_to_zero(spark, awkward_dir, tmp_path, setting):
    setting(limits.RECORDS_PER_BATCH_KEY, "1")
    topic, commits = (
        f"{awkward_dir}/{n}.parquet" for n in ("topic_records", "offset_commits")
    )
    limit_args = ("--records-per-batch", "900")
    main(["catch-up", topic, commits, f"{tmp_path}/raw", f"{tmp_path}/p", *limit_args])
    main(["lag", topic, f"{tmp_path}/p/commits", "--output", f"{tmp_path}/lag"])
    assert {
        row.unread_records for row in spark.read.parquet(f"{tmp_path}/lag").collect()
    } == {0}


def test_watch_alerts_only_for_selected_symbols(spark, tmp_path):
    models_dir = f"{tmp_path}/models"
    output_dir = f"{tmp_path}/out"
    add(spark, SIMPLE_MODEL, models_dir)
    trades = [
        message(price=500),
        message(price=100),
        message(price=500, symbol="ETH-USD"),
    ]
    topic = append_stream_file(
        tmp_path / "in", "topic_records", [record(*args) for args in enumerate(trades)]
    )
    main(["watch", topic, models_dir, output_dir, "--symbols", "BTC-USD"])
    alerts = live_scoring.read_alerts_with_models(spark, output_dir)
    assert [row.record_offset for row in alerts.collect()] == [0]


def test_mllib_export_loads_with_feature_vectors(spark, awkward_dir, tmp_path):
    row_count = zones.overwrite_clean_zone(
        inputs.trades(spark, awkward_dir), f"{tmp_path}/clean"
    )
    main(["train", f"{tmp_path}/clean", f"{tmp_path}/models", "--mllib"])
    main(["load", f"{tmp_path}/models/scored_data", "with_vectors"])
    assert (
        spark.table("with_vectors").where("size(features.values) > 0").count()
        == row_count
    )


@pytest.mark.parametrize("command", ["list", "describe", "audit"])
def test_missing_directory_error_includes_path(spark, tmp_path, capsys, command):
    with pytest.raises(SystemExit):
        main([command, f"{tmp_path}/nowhere"])
    assert "nowhere" in capsys.readouterr().err


def test_run_command_executes_all_stages(spark, capture, tmp_path):
    output_dir = str(tmp_path / "ranked")
    options = ["--frame-format", "text", "--output", output_dir]
    main(["run", capture, f"{tmp_path}/lake", "all_stages", *options])
    ranked = collect_rows(spark.read.parquet(output_dir).orderBy("anomaly_rank"))
    assert [row["volume"] for row in ranked] == PLANTED_PRICES[::-1]


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(named_queries())


def test_end_to_end_pipeline_returns_exactly_the_top_scores(spark, data_dir):
    ranked = feed.feed_to_ranked_anomalies(spark, data_dir).toArrow().to_pandas()
    trades = run_sql(duckdb_sql("ingest_feed_to_clean_zone"), data_dir).to_pandas()
    times = trades.ts.dt.tz_convert("UTC").dt
    categories = (trades.side, trades.symbol)
    one_hot_columns = [
        values == label
        for values in categories
        for label in values.value_counts().index
    ]
    weekdays = (times.dayofweek + 1) % 7 + 1
    vectors = np.column_stack(
        [trades.price, trades.volume, times.hour, weekdays, *one_hot_columns]
    )
    assert_converged(vectors, ranked.centers[0])
    scores = np.sort(distances(vectors, ranked.centers[0]).min(axis=1))[::-1]
    assert list(ranked.anomaly_rank) == list(range(1, len(ranked) + 1))
    assert list(ranked.anomaly_score) == pytest.approx(scores[: len(ranked)])
    assert scores[len(ranked)] < ranked.anomaly_score.min()
    assert_approx_quantile(ranked.anomaly_score.min(), scores, 0.99, 1e-4)
    published = run_sql(duckdb_sql("normalize_feed_stream"), data_dir).to_pandas()
    assert list(published.set_index("frame_id").price[ranked.frame_id]) == list(
        ranked.price
    )
