"""Tests for ingestion from the feed to the clean zone. Corrupt frames and payloads are synthetic."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    DAY,
    at,
    append_stream_file,
    remove_last_commit,
    message,
    record,
    build_input_table,
    ticker,
    write_files,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tradewatch.functions.messages import TRADE_FIELDS
from tradewatch.jobs import cleaning, end_to_end, ingestion
from tradewatch.operators import offsets, raw_files
from tradewatch.plans import feed as feed_queries
from tradewatch.plans import topic as topic_queries
from tradewatch.plans.sql import duckdb_sql
from tradewatch.sources import tables, zones
from tradewatch.sources.commits import CommitLog
from tradewatch.sources.feed import stream_frames
from tradewatch.sources.topics import FolderTopic
from tradewatch.streaming import ingest, run


def frames(first_id, payloads):
    return [(n, 1, at(n), payload) for n, payload in enumerate(payloads, first_id)]


def read_data_files(folder):
    return {
        file: file.read_bytes() for file in folder.rglob("[!._]*") if file.is_file()
    }


@pytest.fixture
def raw_folder(awkward_dir, tmp_path):
    """Write each row of the `raw_objects` table to a file and return the directory."""
    files = collect_rows(run_sql("FROM raw_objects", awkward_dir))
    return write_files(
        tmp_path / "raw zone", {f["object_key"]: f["body"].encode() for f in files}
    )


def test_pipeline_resumes_from_checkpoints_and_reports_every_stage(spark, tmp_path):
    lake = end_to_end.Lake(str(tmp_path / "lake"))

    def ingest_batch(rows):
        source = append_stream_file(tmp_path / "feed", "ticker_frames", rows)
        return end_to_end.ingest_feed(
            tables.stream_with_schema(spark, source, "ticker_frames"), lake
        )

    precise_ticker = ticker(
        price="0.30000000000000004", time="2025-03-03T00:00:00.000001Z"
    )
    ingest_batch(
        frames(
            1,
            [precise_ticker, ticker(side="hold"), "pong", ticker(product_id="XRP-USD")],
        )
    )
    for stage in ("publish", "land/_progress"):
        remove_last_commit(tmp_path / "lake" / "progress" / stage)
    report = ingest_batch(frames(5, [precise_ticker, ticker(last_size="lots")]))

    assert report == end_to_end.IngestionReport(3, 2, 3, 2)
    clean_df = zones.read_clean_zone(spark, lake.path("clean"))
    assert [(row["price"], row["ts"]) for row in collect_rows(clean_df)] == [
        (0.1 + 0.2, at(1e-6))
    ] * 2
    for row in collect_rows(lake.topic.read(spark)):
        assert tuple(json.loads(row["payload"])) == TRADE_FIELDS
    dead_letters = [
        json.loads(row["payload"])
        for row in collect_rows(lake.topic.read_dead_letters(spark))
    ]
    assert {r["frame_id"]: r["outcome"] for r in dead_letters} == {
        3: "malformed",
        6: "bad_number",
    }


def test_listed_products_are_published_with_one_sort(spark, awkward_dir, written_plans):
    feed_queries.subscribe_listed_products(spark, awkward_dir)
    assert [plan.count("Sort [") for plan in written_plans if "payload" in plan] == [
        0,
        1,
    ]


def test_subscription_keeps_duplicate_frames_and_skips_nulls(spark, tmp_path):
    statuses = [
        ("A", "online"),
        ("A", "online"),
        ("B", None),
        ("C", "Online"),
        (None, "online"),
    ]
    products = [(symbol, None, None, status, None) for symbol, status in statuses]
    rows = frames(
        1, [*(ticker(product_id=symbol) for symbol in ("A", "B", "C", None)), None, ""]
    )
    append_stream_file(tmp_path / "products.parquet", "products", products)
    append_stream_file(tmp_path / "ticker_frames.parquet", "ticker_frames", rows * 2)
    published_df = feed_queries.subscribe_listed_products(spark, str(tmp_path))
    assert_same_rows(
        published_df, [(1, "A", 100.5, 2.0, "buy", "2025-03-03T00:00:00Z")] * 2
    )


def test_landing_appends_small_files_without_modifying_existing_ones(spark, tmp_path):
    raw_path = tmp_path / "raw"

    def land_records(rows, checkpoint_name="progress"):
        topic = FolderTopic(
            append_stream_file(tmp_path / "topic", "topic_records", rows)
        )
        ingestion.land_topic(
            spark, topic, str(raw_path), str(tmp_path / checkpoint_name)
        )

    land_records(
        [record(n, json.dumps({"n": n, "é": [n]}, indent=1)) for n in range(250)]
    )
    files_before = read_data_files(raw_path)
    assert sorted(content.count(b"\n") for content in files_before.values()) == [
        50,
        100,
        100,
    ]

    remove_last_commit(tmp_path / "progress" / "_progress")
    land_records(
        [
            record(250, '{"n": 250, "é": [250]}'),
            record(251, None),
            record(252, b"\xff", 3),
        ]
    )
    files_after = read_data_files(raw_path)
    assert files_before.items() <= files_after.items()
    lines = [
        json.loads(line)
        for content in files_after.values()
        for line in content.splitlines()
    ]
    assert sorted(lines, key=lambda line: line["n"]) == [
        {"n": n, "é": [n]} for n in range(251)
    ]
    assert_same_rows(
        ingest.read_quarantined_records(spark, str(raw_path)).drop("appended_at"),
        [(0, 251, None, "no_payload"), (3, 252, b"\xff", "not_utf8")],
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        land_records([], checkpoint_name="other")


def test_publish_and_land_skips_records_published_before_first_run(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    raw_path = str(tmp_path / "raw")
    checkpoint_path = str(tmp_path / "progress")

    def append_and_stream_feed(first_id, price):
        rows = frames(first_id, [ticker(price=price)])
        source = append_stream_file(tmp_path / "feed", "ticker_frames", rows)
        return tables.stream_with_schema(spark, source, "ticker_frames")

    run(
        ingest.normalize_feed(
            append_and_stream_feed(1, "1"), topic, f"{checkpoint_path}/publish"
        )
    )
    ingestion.publish_and_land(
        append_and_stream_feed(9, "2"), topic, raw_path, checkpoint_path
    )
    ingestion.publish_and_land(
        append_and_stream_feed(10, "3"), topic, raw_path, checkpoint_path
    )
    assert_same_rows(
        zones.read_raw_zone(spark, raw_path).select("price"), [(2.0,), (3.0,)]
    )


def test_landing_from_latest_includes_all_new_frames_regardless_of_id(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic", partitions=2)
    raw_path = f"{tmp_path}/raw"

    def publish(prices):
        lines = "\n".join(ticker(price=str(price)) for price in prices)
        source = write_files(tmp_path / "feed", {f"{prices.start}.txt": lines.encode()})
        run(
            ingest.normalize_feed(
                stream_frames(spark, source, "text"), topic, f"{tmp_path}/sent"
            )
        )

    for prices in (range(1, 1001), range(1001, 1601), range(1601, 2001)):
        publish(prices)
        remove_last_commit(tmp_path / "sent")
        ingestion.land_topic(
            spark, topic, raw_path, f"{tmp_path}/landing", from_latest=True
        )
    landed_df = zones.read_raw_zone(spark, raw_path).select("price")
    assert_same_rows(landed_df, [(float(price),) for price in range(1001, 2001)])
    assert topic.receipt(spark).messages == topic.read(spark).count() == 2000
    lag_df = offsets.compute_consumer_lag(
        topic.read(spark),
        ingest.get_ingest_commit_log(f"{tmp_path}/landing").read(spark),
    )
    assert_same_rows(
        lag_df.selectExpr("next_offset > 0", "unread_records"), [(True, 0)] * 2
    )


def test_catch_up_recovers_from_failure_between_write_and_commit(
    spark, tmp_path, monkeypatch
):
    raw_path = f"{tmp_path}/raw"
    checkpoint_path = f"{tmp_path}/progress"
    original_commit = CommitLog.commit
    rows = [record(n, message(price=n), partition=n % 3) for n in range(12, 0, -1)]
    topic = FolderTopic(
        append_stream_file(
            tmp_path / "topic", "topic_records", [*rows, record(15, "?")]
        )
    )
    commit_rows = [(2**62, "landers", 0, 6, at(0)), (5, "landers", 1, 0, at(0))]
    commits_df = spark.createDataFrame(build_input_table("offset_commits", commit_rows))

    def fail_on_second_batch(commit_log, records, batch_id):
        if batch_id == 1:
            raise OSError("connection lost")
        original_commit(commit_log, records, batch_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CommitLog, "commit", fail_on_second_batch)
        ingestion.catch_up(topic, commits_df, raw_path, checkpoint_path, 3, "landers")
    files_before = read_data_files(tmp_path / "raw")
    for _ in range(2):
        ingestion.catch_up(topic, commits_df, raw_path, checkpoint_path, 3, "landers")

    assert files_before.items() <= read_data_files(tmp_path / "raw").items()
    expected_prices = [(float(price),) for price in (1, 4, 6, 7, 9, 10, 12)]
    assert_same_rows(
        zones.read_raw_zone(spark, raw_path).select("price"), expected_prices
    )
    new_commits_df = ingest.get_ingest_commit_log(checkpoint_path).read(spark)
    expected_offsets = [(0, 0, 7), (0, 1, 5), (1, 0, 10), (1, 1, 11), (2, 0, 16)]
    assert_same_rows(
        new_commits_df.select("micro_batch", "partition_id", "next_offset"),
        expected_offsets,
    )
    lag_df = offsets.compute_consumer_lag(
        topic.read(spark), commits_df.union(new_commits_df.drop("micro_batch"))
    )
    assert_same_rows(
        lag_df.select("next_offset", "unread_records"), [(16, 0), (11, 0), (None, 0)]
    )


def test_consumer_resumes_from_committed_offsets_then_from_checkpoint(spark, tmp_path):
    consumer_path = str(tmp_path / "reader")
    commits_df = spark.createDataFrame(
        build_input_table("offset_commits", [(1, "landers", 0, 6, at(0))])
    )
    for rows in (
        [
            record(5, "read"),
            record(6, "unread"),
            record(1, "before joining", partition=1),
        ],
        [
            record(2, "after joining", partition=1),
            record(0, "new partition", partition=2),
        ],
    ):
        topic = FolderTopic(
            append_stream_file(tmp_path / "topic", "topic_records", rows)
        )
        ingestion.resume_consumer(spark, topic, commits_df, consumer_path, "landers")
    delivered_df = ingestion.read_delivered(spark, consumer_path).select("message")
    assert_same_rows(
        delivered_df, [("unread",), ("after joining",), ("new partition",)]
    )
    offsets_df = (
        spark.read.parquet(f"{consumer_path}/commits")
        .select("partition_id", "next_offset")
        .distinct()
    )
    assert_same_rows(offsets_df, [(0, 7), (1, 3), (2, 1)])


def test_republished_messages_match_source_trades_exactly(spark, data_dir):
    trades_by_id = {
        row["line_id"]: row
        for row in collect_rows(run_sql(duckdb_sql("clean_trades"), data_dir))
    }
    for row in collect_rows(topic_queries.republish_trades(spark, data_dir)):
        trade = trades_by_id.pop(row["line_id"])
        assert list(json.loads(row["message"]).items()) == [
            (f, trade[f]) for f in TRADE_FIELDS
        ]
    assert not trades_by_id


def test_cleaning_overwrites_clean_zone(spark, awkward_dir, raw_folder, tmp_path):
    clean_path = write_files(
        tmp_path / "clean", {"part-stale.json": message().encode()}
    )
    report = cleaning.rebuild_clean_zone(
        spark, raw_folder, clean_path, infer_schema=True
    )
    sql = f"SELECT * EXCLUDE (object_key, trade_date) FROM ({duckdb_sql('clean_new_files_stream')})"
    assert_matches_sql(zones.read_clean_zone(spark, clean_path), sql, awkward_dir)
    audit_pdf = run_sql(duckdb_sql("audit_raw_files"), awkward_dir).to_pandas()
    expected_counts = [
        audit_pdf[name].sum() for name in ("line_count", "corrupt_lines", "clean_lines")
    ]
    assert [
        report.raw_lines,
        report.corrupt_lines,
        report.clean_rows,
    ] == expected_counts
    assert report.raw_schema.startswith(
        "Price bigint, note string, origin struct, price string"
    )


def test_cleaning_rejects_overlapping_input_and_output_paths(
    spark, raw_folder, tmp_path
):
    for clean_path in (raw_folder, f"file:{tmp_path}", f"{raw_folder}/clean"):
        with pytest.raises(ValueError, match="must not contain each other"):
            cleaning.rebuild_clean_zone(spark, raw_folder, clean_path)


@pytest.mark.parametrize(
    "name", ["notes.txt", "photos/a.png", ".git/HEAD", "_spark_metadata/0"]
)
def test_cleaning_refuses_to_overwrite_unrelated_files(
    spark, raw_folder, tmp_path, name
):
    folder = write_files(tmp_path / "other", {name: b"keep", "part-0.json": b""})
    for clean_path in (folder, f"{folder}/{name}"):
        with pytest.raises(ValueError, match="not replacing it"):
            cleaning.rebuild_clean_zone(spark, raw_folder, clean_path)
    assert (tmp_path / "other" / name).read_bytes() == b"keep"


def test_compaction_is_idempotent_and_writes_one_file_per_date(
    spark, awkward_dir, tmp_path
):
    files_df = tables.read_table(spark, awkward_dir, "raw_objects").repartition(4)
    for _ in range(2):
        compacted_df = cleaning.compact(files_df, str(tmp_path))
    assert_matches_sql(compacted_df, duckdb_sql("compact_raw_zone"), awkward_dir)
    assert {
        len(read_data_files(folder)) for folder in tmp_path.glob("landed_date=*")
    } == {1}


def test_folder_audit_matches_table_audit(spark, awkward_dir, raw_folder):
    audit_df = raw_files.audit_files(zones.read_raw_files(spark, raw_folder))
    assert_matches_sql(audit_df, duckdb_sql("audit_raw_files"), awkward_dir)


def test_late_trades_are_appended_to_their_date_partition(spark, tmp_path):
    clean_path = str(tmp_path / "clean")
    for name, seconds in (("first +1%.json", [0, DAY]), ("sub/second.json", [5])):
        raw_path = write_files(
            tmp_path / "raw", {name: "\r\n".join(map(message, seconds)).encode()}
        )
        lines_df = zones.stream_raw_lines(spark, raw_path)
        run(ingest.clean_new_files(lines_df, clean_path, str(tmp_path / "progress")))
    first_day_df = ingest.read_partitioned_clean_zone(spark, clean_path).where(
        "trade_date = DATE'2025-03-03'"
    )
    expected = [("first +1%.json", at(0)), ("sub/second.json", at(5))]
    assert_same_rows(first_day_df.select("object_key", "ts"), expected)
    assert len(list((tmp_path / "clean").glob("trade_date=*"))) == 2


def test_micro_batch_writes_one_file_per_date(spark, tmp_path):
    content = "\n".join(map(message, (0, DAY))).encode()
    raw_path = write_files(tmp_path / "raw", {f"{n}.json": content for n in range(6)})
    lines_df = zones.stream_raw_lines(spark, raw_path)
    run(ingest.clean_new_files(lines_df, f"{tmp_path}/out", f"{tmp_path}/progress"))
    assert len(list(tmp_path.glob("out/trade_date=*/*.parquet"))) == 2
