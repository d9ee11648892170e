"""Tests for loading staged files. The schema-drift and corrupt files are synthetic."""

import io
import re
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.builders import (
    at,
    append_stream_file,
    remove_last_commit,
    parquet_bytes,
    write_files,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tradewatch.jobs import loading
from tradewatch.jobs.loading import LoadReport
from tradewatch.plans import warehouse
from tradewatch.sources import catalog, file_tasks, stage, tables
from tradewatch.sources.sinks import file_sink
from tradewatch.streaming import run, stage_loads

TARGET_SCHEMA = (
    StructType().add("symbol", "string").add("price", "double").add("flag", "integer")
)
VALID_PARQUET = parquet_bytes(
    symbol=["A", None], price=[1.5, None], flag=pa.array([1, None], pa.int32())
)
SCHEMA_DRIFT_FILES = {
    "sound.parquet": VALID_PARQUET,
    "deep/er/re cased.parquet": parquet_bytes(
        FLAG=[0, 2**40], Price=[2, 3], SYMBOL=["B", "lost"]
    ),
    "deep/text.parquet": parquet_bytes(
        price=[" +3e0 ", "", "NaN", "1e999", None], venue=[1] * 5
    ),
    "decimal.parquet": parquet_bytes(
        price=[Decimal("0.1")], symbol=pa.array(["C"]).dictionary_encode()
    ),
    "mistyped.parquet": parquet_bytes(symbol=[7, None, None], price=[None, True, None]),
    "no-rows.parquet": parquet_bytes(price=pa.array([], pa.float32())),
    "twice.parquet": parquet_bytes(price=[1.0], PRICE=[2.0]),
    "cut.parquet": VALID_PARQUET[:-9],
    "notes.txt": b"export failed",
    "deep/_SUCCESS": b"",
}
EXPECTED_ROWS = [("A", 1.5, 1), ("B", 2.0, 0), (None, 3.0, None), ("C", 0.1, None)] + [
    (None,) * 3
] * 3


def test_list_folder_returns_metadata_for_all_files(spark, tmp_path):
    listing_df = stage.select_file_metadata(
        stage.list_folder(spark, write_files(tmp_path / "a b%20", SCHEMA_DRIFT_FILES))
    )
    expected = [(name, len(content)) for name, content in SCHEMA_DRIFT_FILES.items()]
    assert_same_rows(listing_df.drop("modified_at"), expected)
    for row in collect_rows(listing_df):
        mtime = (tmp_path / "a b%20" / row["file_path"]).stat().st_mtime
        assert row["modified_at"].timestamp() == pytest.approx(mtime, abs=1e-3)


def test_load_by_name_skips_invalid_rows_and_unreadable_files(spark, tmp_path):
    catalog.create_or_replace_table(spark, "drifting", TARGET_SCHEMA)
    files_df = stage.list_folder(spark, write_files(tmp_path, SCHEMA_DRIFT_FILES))
    assert loading.load_by_name(files_df, "drifting") == LoadReport(
        6, 4, len(EXPECTED_ROWS), 6
    )
    assert_same_rows(spark.table("drifting"), EXPECTED_ROWS)


def test_load_folder_widens_types_and_replaces_table(spark, tmp_path):
    files = {
        "a.parquet": parquet_bytes(Price=[1], note=[True], tags=[[1.0]]),
        "b/b.parquet": parquet_bytes(PRICE=[2.5], NOTE=["x"]),
        "broken.parquet": b"PAR1",
        "_temporary/c.parquet": parquet_bytes(price=[9.0]),
    }
    for _ in range(2):
        report = loading.load_folder(spark, write_files(tmp_path, files), "widened")
    assert report == LoadReport(2, 1, 2, 0)
    assert_same_rows(spark.table("widened"), [(1.0, "true", [1.0]), (2.5, "x", None)])


def test_file_with_valid_footer_and_corrupt_pages_counts_as_skipped(spark, tmp_path):
    corrupt_parquet = VALID_PARQUET[:4] + b"\xff" * 40 + VALID_PARQUET[44:]
    folder = write_files(
        tmp_path, {"sound.parquet": VALID_PARQUET, "damaged.parquet": corrupt_parquet}
    )
    assert loading.load_folder(spark, folder, "damaged") == LoadReport(1, 1, 2, 0)
    assert spark.table("damaged").count() == 2


def test_files_with_compatible_schemas_load_despite_unreadable_files(spark, tmp_path):
    names = ("sound.parquet", "twice.parquet", "cut.parquet", "notes.txt")
    files = {name: SCHEMA_DRIFT_FILES[name] for name in names} | {
        "more.parquet": parquet_bytes(PRICE=[7.0])
    }
    report = loading.load_folder(spark, write_files(tmp_path, files), "agreed")
    assert report == LoadReport(2, 3, 3, 0)
    prices_df = spark.table("agreed").select("price")
    assert_same_rows(prices_df, [(1.5,), (None,), (7.0,)])


def make_partially_corrupt_parquet() -> bytes:
    """Build a Parquet file with an extra column, a valid first row group and a corrupt second one."""
    buffer = io.BytesIO()
    pq.write_table(
        pa.table({"price": [8.0, 9.0], "rare": [1, 2]}), buffer, row_group_size=1
    )
    page_offset = pq.read_metadata(buffer).row_group(1).column(1).dictionary_page_offset
    return (
        buffer.getvalue()[:page_offset]
        + b"\xff" * 30
        + buffer.getvalue()[page_offset + 30 :]
    )


def test_only_files_spark_cannot_read_fall_back_to_per_file_decoding(
    spark, tmp_path, monkeypatch
):
    files = {f"{n}.parquet": VALID_PARQUET for n in range(3)}
    files |= {
        "half.parquet": make_partially_corrupt_parquet(),
        "text.parquet": parquet_bytes(flag=["x"]),
    }
    decoded_paths, original_decode = [], stage.decode

    def decode_spy(files_df, *args):
        decoded_paths.extend(row.file_path for row in files_df.collect())
        return original_decode(files_df, *args)

    monkeypatch.setattr(stage, "decode", decode_spy)
    report = loading.load_folder(spark, write_files(tmp_path, files), "mixed")
    assert report == LoadReport(4, 1, 7, 0)
    assert sorted(decoded_paths) == ["half.parquet", "text.parquet"]
    assert sorted(spark.table("mixed").columns) == ["flag", "price", "symbol"]
    expected = [(1.5, "1"), (None, None)] * 3 + [(None, "x")]
    assert_same_rows(spark.table("mixed").select("price", "flag"), expected)


def test_all_stage_queries_agree_on_which_files_are_readable(spark, tmp_path):
    files = [
        ("sound.parquet", at(0), VALID_PARQUET),
        ("half.parquet", at(0), make_partially_corrupt_parquet()),
    ]
    append_stream_file(tmp_path / "stage_files.parquet", "stage_files", files)
    columns_df = warehouse.infer_stage_schema(spark, str(tmp_path)).select(
        "column_name", "files"
    )
    assert_same_rows(columns_df, [("symbol", 1), ("price", 1), ("flag", 1)])
    [result] = warehouse.create_table_from_stage(spark, str(tmp_path)).collect()
    assert (len(result.template), result.readable_files, result.skipped_files) == (
        3,
        1,
        1,
    )
    assert warehouse.load_stage_by_name(spark, str(tmp_path)).count() == 2
    history_df = warehouse.load_new_stage_files(spark, str(tmp_path))
    expected_statuses = [("sound.parquet", "loaded"), ("half.parquet", "unreadable")]
    assert_same_rows(history_df.select("file_path", "load_status"), expected_statuses)


def test_partition_columns_are_loaded_from_the_path(spark, tmp_path):
    files = {
        "day=2025-03-03/venue=a%3Ab+c/1.parquet": parquet_bytes(price=[1.0, 2.0]),
        "day=2025-03-04/venue=7/2.parquet": parquet_bytes(price=[3]),
        "day=__HIVE_DEFAULT_PARTITION__/3.parquet": parquet_bytes(price=[4.0]),
    }
    loading.load_folder(spark, write_files(tmp_path / "run=1", files), "dated")
    first_day = at(0).date()
    second_day = at(86_400).date()
    for name in ("dated", "dated_stage"):
        assert spark.table(name).columns == ["price", "day", "venue"]
    assert_same_rows(
        spark.table("dated"),
        [
            (1.0, first_day, "a:b+c"),
            (2.0, first_day, "a:b+c"),
            (3.0, second_day, "7"),
            (4.0, None, None),
        ],
    )


def test_flat_folder_listing_is_paginated(tmp_path, monkeypatch):
    monkeypatch.setattr(file_tasks, "ENTRIES_PER_PAGE", 4)
    folder = write_files(tmp_path, {str(n): b"" for n in range(10)})
    entry = {
        "file_path": "",
        "location": f"file:{folder}",
        "size_bytes": 0,
        "modified_at": at(0),
    }
    root = pa.RecordBatch.from_pylist([entry | {"is_folder": True}])
    assert list(map(len, file_tasks.list_entries([root], root.schema, False))) == [
        0,
        4,
        4,
        2,
    ]


def test_uncommitted_micro_batch_files_are_not_loaded(spark, tmp_path):
    source = write_files(tmp_path / "in", {"sound.parquet": VALID_PARQUET})
    output_path = str(tmp_path / "out put")
    stream_df = spark.readStream.schema(TARGET_SCHEMA).parquet(source)
    run(file_sink(stream_df, output_path, str(tmp_path / "progress")))
    write_files(tmp_path / "out put", {"part-never-committed.parquet": VALID_PARQUET})
    assert loading.load_folder(spark, output_path, "streamed") == LoadReport(1, 0, 2, 0)


def test_inferred_column_types_match_spark_parquet_reader(spark, tmp_path):
    content = parquet_bytes(
        small=pa.array([1], pa.int8()),
        unsigned=pa.array([1], pa.uint32()),
        long_text=pa.array(["x"], pa.large_string()),
        coded=pa.array(["x"]).dictionary_encode(),
        amount=[Decimal("1.50")],
        day=[at(0).date()],
        instant=[at(0)],
        wall_clock=[at(0).replace(tzinfo=None)],
        nested=[{"Values": [1.0], "raw": b"x"}],
        lookup=pa.array([[("k", 1)]], pa.map_(pa.string(), pa.int64())),
    )
    folder = write_files(tmp_path, {"typed.parquet": content})
    columns_df = stage.describe_columns(
        stage.read_footers(stage.list_folder(spark, folder))
    )
    expected = [
        (name, dtype.lower()) for name, dtype in spark.read.parquet(folder).dtypes
    ]
    assert_same_rows(columns_df.select("column_name", "column_type"), expected)
    catalog.create_or_replace_table(spark, "typed", spark.read.parquet(folder).schema)
    loading.load_by_name(stage.list_folder(spark, folder), "typed")
    assert spark.table("typed").collect() == spark.read.parquet(folder).collect()


def test_files_are_loaded_exactly_once(spark, tmp_path):
    output_path = str(tmp_path / "out")
    files = [(name, at(0), content) for name, content in SCHEMA_DRIFT_FILES.items()]
    for batch_index, batch_files in enumerate((files[:2], files[1:5], files)):
        source = append_stream_file(tmp_path / "in", "stage_files", batch_files)
        run(
            stage_loads.load_new_files(
                tables.stream_with_schema(spark, source, "stage_files"),
                TARGET_SCHEMA,
                output_path,
            )
        )
        if batch_index == 1:
            remove_last_commit(tmp_path / "out" / "_progress")
    assert_same_rows(
        stage_loads.read_loaded(spark, TARGET_SCHEMA, output_path), EXPECTED_ROWS
    )
    history_df = stage_loads.read_history(spark, output_path)
    assert_same_rows(
        history_df.select("file_path"), [(name,) for name in SCHEMA_DRIFT_FILES]
    )


def test_load_new_files_from_folder_stream(spark, tmp_path):
    output_path = str(tmp_path / "out")
    files_df = stage.stream_folder(
        spark, write_files(tmp_path / "in", SCHEMA_DRIFT_FILES)
    )
    run(stage_loads.load_new_files(files_df, TARGET_SCHEMA, output_path))
    assert_same_rows(
        stage_loads.read_loaded(spark, TARGET_SCHEMA, output_path), EXPECTED_ROWS
    )
    paths_df = stage_loads.read_history(spark, output_path).select("file_path")
    assert_same_rows(
        paths_df, [(name,) for name, content in SCHEMA_DRIFT_FILES.items() if content]
    )


@pytest.fixture
def staged(data_dir):
    """Map each staged file path to its Arrow table, or to None if the file is unreadable."""
    tables_by_path = {}
    for row in collect_rows(run_sql("FROM stage_files", data_dir)):
        try:
            table = pq.ParquetFile(io.BytesIO(row["file_bytes"])).read()
            has_unique_columns = (
                len({name.lower() for name in table.column_names}) == table.num_columns
            )
            tables_by_path[row["file_path"]] = table if has_unique_columns else None
        except pa.ArrowInvalid:
            tables_by_path[row["file_path"]] = None
    return tables_by_path


def loadable_rows(table):
    for row in table.rename_columns(
        [name.lower() for name in table.column_names]
    ).to_pylist():
        raw_values = [row.get("price"), row.get("volume")]
        string_values = [value for value in raw_values if isinstance(value, str)]
        if all(
            re.fullmatch(r" *[+-]?\d+\.?\d*([eE][+-]?\d+)? *", text)
            for text in string_values
        ):
            price, volume = (
                None if value is None else float(value) for value in raw_values
            )
            yield row.get("symbol"), price, volume, row.get("side"), row.get(
                "timestamp"
            )


def test_stage_load_matches_row_by_row_reference(spark, data_dir, staged):
    expected_rows, expected_history = [], []
    for path, table in staged.items():
        valid_rows = [] if table is None else list(loadable_rows(table))
        skipped_count = 0 if table is None else table.num_rows - len(valid_rows)
        status = (
            "unreadable"
            if table is None
            else "incomplete" if skipped_count else "loaded"
        )
        expected_rows += valid_rows
        expected_history.append((path, status, len(valid_rows), skipped_count))
    assert_same_rows(warehouse.load_stage_by_name(spark, data_dir), expected_rows)
    assert_same_rows(warehouse.load_new_stage_files(spark, data_dir), expected_history)


def test_stage_schemas_are_inferred_and_merged(spark, data_dir, staged):
    arrow_to_spark_types = {"int32": "int", "int64": "bigint", "bool": "boolean"}
    readable_tables = [table for table in staged.values() if table is not None]
    occurrences = {}
    for table in readable_tables:
        for position, field in enumerate(table.schema):
            name_and_type = field.name.lower(), arrow_to_spark_types.get(
                str(field.type), str(field.type)
            )
            occurrences.setdefault(name_and_type, []).append((position, field.name))
    expected_columns = [
        (*key, len(fields), sorted({name for _, name in fields}), min(fields)[0])
        for key, fields in occurrences.items()
    ]
    assert_same_rows(warehouse.infer_stage_schema(spark, data_dir), expected_columns)

    [result] = collect_rows(warehouse.create_table_from_stage(spark, data_dir))
    conflicting_columns = {
        name
        for name, type_count in Counter(name for name, _ in occurrences).items()
        if type_count > 1
    }
    widened_types = {
        name: "string" if (name, "string") in occurrences else "double"
        for name in conflicting_columns
    }
    expected_template = sorted((dict(list(occurrences)) | widened_types).items())
    assert [
        tuple(column.values()) for column in result["template"]
    ] == expected_template
    assert (
        result["readable_files"]
        == len(readable_tables)
        == len(staged) - result["skipped_files"]
    )
    assert spark.table("stage_template").isEmpty()
