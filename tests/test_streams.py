"""Streaming results must not depend on micro-batch boundaries, restarts or failures."""

import threading
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    DAY,
    HOUR,
    SIMPLE_MODEL,
    at,
    append_stream_file,
    remove_last_commit,
    message,
    record,
)
from tests.comparing import assert_same_rows, collect_rows
from tradewatch.operators.scoring import score
from tradewatch.operators.validation import clean, clean_records
from tradewatch.plans import inputs, named_queries, training
from tradewatch.sources import limits, models, storage, tables
from tradewatch.sources.topics import FolderTopic
from tradewatch.streaming import (
    count_batches,
    daily_centers,
    live_scoring,
    monitors,
    run,
)
from tradewatch.workspace import get_run_dir


@pytest.fixture
def in_pieces(spark, awkward_dir, tmp_path):
    """Stream a table through a job in three chunks, restarting after each and replaying one batch."""

    def run_in_chunks(table_name, job, checkpoint="out/_progress", order=None):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        ordered_table = table.sort_by(order) if order else table
        rows = [tuple(row.values()) for row in collect_rows(ordered_table)]
        for index, chunk in enumerate((rows[:250], rows[250:611], rows[611:])):
            source = append_stream_file(tmp_path / "in", table_name, chunk)
            run(
                *job(
                    tables.stream_with_schema(spark, source, table_name),
                    str(tmp_path / "out"),
                )
            )
            if index == 1:
                remove_last_commit(tmp_path / checkpoint)
        return str(tmp_path / "out")

    return run_in_chunks


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return inputs.load_latest_model(spark, awkward_dir)


def test_batch_numbering_continues_across_runs_and_rejects_out_of_order_offsets(
    spark, tmp_path
):
    def write_batches(rows):
        topic = FolderTopic(append_stream_file(tmp_path / "in", "topic_records", rows))
        run(
            count_batches.write_fixed_size_batches(
                topic.stream(spark), str(tmp_path / "out"), size=2
            )
        )

    write_batches([record(10, "{}"), record(12, "{}")])
    write_batches([record(13, "not json")])
    write_batches([record(20, "{}"), record(21, "{}", seconds=1.9)])
    batches_df = count_batches.read_full_batches(spark, str(tmp_path / "out"))
    assert_same_rows(
        batches_df.select("batch_number", "first_offset", "last_offset", "batch_label"),
        [
            (0, 10, 12, "raw/stock-data/batch_1740960000.json"),
            (1, 20, 21, "raw/stock-data/batch_1740960001.json"),
        ],
    )
    with pytest.raises(StreamingQueryException, match="went back to offset 15"):
        write_batches([record(15, "{}")])


def test_daily_centers_handle_a_day_split_across_batches(
    spark, awkward_dir, in_pieces, model
):
    def job(raw_df, output_path):
        return [
            daily_centers.update_centers(
                clean(tables.to_trade_messages(raw_df)), model, output_path
            )
        ]

    centers_path = in_pieces("raw_trades", job, order="landed_at")
    expected = [
        tuple(row)
        for row in training.update_centers_stream(spark, awkward_dir).collect()
    ]
    assert_same_rows(daily_centers.read_history(spark, centers_path), expected)
    latest_model = daily_centers.load_current_model(spark, centers_path, model)
    assert latest_model.centers[-1] == pytest.approx(max(expected)[2])


def test_daily_updates_are_idempotent_after_partial_batch_failure(
    spark, tmp_path, monkeypatch
):
    rows = [
        (day, at(day * DAY), "BTC-USD", str(100 + 10 * day), "1", "buy", "2025-03-03")
        for day in range(3)
    ]
    raw_df = tables.stream_with_schema(
        spark, append_stream_file(tmp_path / "in", "raw_trades", rows), "raw_trades"
    )
    centers_path = str(tmp_path / "out")
    original_publish = storage.publish_text
    writer = daily_centers.update_centers(
        clean(tables.to_trade_messages(raw_df)), SIMPLE_MODEL, centers_path
    )

    def fail_on_last_day(session, path, content):
        if "2025-03-05" in content:
            raise OSError("connection lost")
        original_publish(session, path, content)

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(storage, "publish_text", fail_on_last_day)
        run(writer)
    assert (
        daily_centers.load_current_model(spark, centers_path, SIMPLE_MODEL).centers[0][
            0
        ]
        == 105
    )
    run(writer)
    history_df = daily_centers.read_history(spark, centers_path).filter("cluster = 0")
    expected = [(100.0, 1, 1), (105.0, 1, 2), (110.0, 1, 3)]
    assert_same_rows(
        history_df.selectExpr("center[0]", "new_trades", "total_trades"), expected
    )


def test_closed_window_drops_late_trades(spark, tmp_path):
    path = str(tmp_path / "windows")
    batches = [
        [
            record(1, message(10), seconds=10),
            record(2, message(400 * DAY), seconds=2 * HOUR),
        ],
        [
            record(3, message(20), seconds=3 * HOUR),
            record(4, message(4 * HOUR), seconds=4 * HOUR),
        ],
    ]
    for rows in batches:
        records_df = FolderTopic(
            append_stream_file(tmp_path / "in", "topic_records", rows)
        ).stream(spark)
        scored_df = score(clean_records(records_df), SIMPLE_MODEL)
        run(monitors.write_closed_windows(scored_df, path, str(tmp_path / "progress")))
    actual_df = monitors.read_closed_windows(spark, path).select(
        "window_start", "trades"
    )
    assert_same_rows(actual_df, [(at(0), 1), (at(2 * HOUR), 1)])


def test_scoring_continues_during_retraining_then_uses_new_model(spark, tmp_path):
    models_path = str(tmp_path / "models")
    output_path = str(tmp_path / "out")
    models.add(spark, SIMPLE_MODEL, models_path)
    allow_retrain = threading.Event()

    def retrain():
        assert allow_retrain.wait(300)
        return models.add(spark, replace(SIMPLE_MODEL, threshold=1000.0), models_path)

    def score_next(offset):
        source = append_stream_file(
            tmp_path / "in", "topic_records", [record(offset, message(price=500))]
        )
        run(
            live_scoring.score_with_latest_model(
                FolderTopic(source).stream(spark), models_path, output_path
            )
        )

    with live_scoring.in_background(spark, retrain):
        score_next(1)
        allow_retrain.set()
    score_next(2)
    actual_df = live_scoring.read_scored_with_models(spark, output_path)
    assert_same_rows(
        actual_df.select("record_offset", "model_id", "anomaly_prediction"),
        [(1, 1, 1), (2, 2, 0)],
    )


def test_replayed_batch_uses_original_model_after_replacement(spark, tmp_path):
    models_path = str(tmp_path / "models")
    output_path = str(tmp_path / "out")
    for offset, threshold in enumerate((200.0, 1000.0)):
        models.save(spark, [replace(SIMPLE_MODEL, threshold=threshold)], models_path)
        source = append_stream_file(
            tmp_path / "in", "topic_records", [record(offset, message(price=500))]
        )
        run(
            live_scoring.score_with_latest_model(
                FolderTopic(source).stream(spark), models_path, output_path
            )
        )
        remove_last_commit(tmp_path / "out" / "_progress")
    columns = ("record_offset", "model_id", "anomaly_prediction")
    actual_df = live_scoring.read_scored_with_models(spark, output_path)
    assert_same_rows(actual_df.select(*columns), [(0, 1, 1), (1, 2, 0)])
    assert_same_rows(
        live_scoring.read_alerts_with_models(spark, output_path).select(*columns),
        [(0, 1, 1)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "anomaly_bursts_stream",
        "count_batches_stream",
        "land_topic_stream",
        "normalize_feed_stream",
        "update_centers_stream",
    ],
)
def test_rate_limited_micro_batches_match_single_batch_result(
    spark, awkward_dir, tmp_path, setting, name
):
    for path in Path(awkward_dir).glob("*.parquet"):
        table = pq.read_table(path)
        (tmp_path / path.name).mkdir()
        for part in range(2):
            rows = table.take(np.arange(part, len(table), 2))
            pq.write_table(rows, tmp_path / path.name / f"{part}.parquet")
    query = named_queries()[name]
    expected = [tuple(row.values()) for row in collect_rows(query(spark, awkward_dir))]
    commits_before = set(Path(get_run_dir(spark)).rglob("commits/1"))
    setting(limits.FILES_PER_BATCH_KEY, "1")
    setting(limits.RECORDS_PER_BATCH_KEY, "500")
    assert_same_rows(query(spark, str(tmp_path)), expected)
    assert set(Path(get_run_dir(spark)).rglob("commits/1")) - commits_before


def test_failed_retraining_is_retried(spark):
    attempts, succeeded = [], threading.Event()

    def retrain():
        attempts.append(None)
        if len(attempts) == 1:
            raise RuntimeError("no capacity")
        succeeded.set()
        return SIMPLE_MODEL

    with live_scoring.in_background(spark, retrain, pause=0.01):
        assert succeeded.wait(60)


def test_query_failure_stops_other_queries(spark, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise RuntimeError("sink is full")

    source = append_stream_file(tmp_path / "in", "topic_records", [record(1, "{}")])
    records_df = FolderTopic(source).stream(spark)
    healthy_writer = records_df.writeStream.format("noop").option(
        "checkpointLocation", f"{tmp_path}/a"
    )
    failing_writer = records_df.writeStream.foreachBatch(fail_batch).option(
        "checkpointLocation", f"{tmp_path}/b"
    )
    with pytest.raises(StreamingQueryException, match="sink is full"):
        run(healthy_writer, failing_writer, every="1 second")
    assert not spark.streams.active
