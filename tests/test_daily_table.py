from datetime import date

import pytest

from tests.comparing import assert_same_rows
from tradewatch.sources import storage
from tradewatch.sources.daily_table import DailyTable

FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (3, 4, 5))
TABLE_SCHEMA = "id int, day date, value string, original string"
INITIAL_ROWS = [(1, FIRST, "a", "a"), (2, SECOND, "b", None), (3, SECOND, "c", "c")]
UPDATES = [(2, SECOND, None, "x"), (4, THIRD, "y", "y")]
MERGED = [INITIAL_ROWS[0], (2, SECOND, None, None), INITIAL_ROWS[2], UPDATES[1]]


@pytest.fixture
def table(spark, tmp_path):
    daily_table = DailyTable(spark, str(tmp_path), "day")
    daily_table.replace_dates(spark.createDataFrame(INITIAL_ROWS, TABLE_SCHEMA))
    return daily_table


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, table):
    unaffected_folder = table.version().folders[str(FIRST)]
    for _ in range(2):
        table.upsert(
            spark.createDataFrame(UPDATES, TABLE_SCHEMA), "id", keep=["original"]
        )
        assert_same_rows(table.read(), MERGED)
    assert table.version().folders[str(FIRST)] == unaffected_folder
    for folder in table.superseded_folders():
        assert not any(folder in file for file in table.read().inputFiles())
    assert len(table.superseded_folders()) == 3


def test_failed_upsert_leaves_table_unchanged(spark, table, monkeypatch):
    def raise_os_error(*args):
        raise OSError("connection lost")

    updates_df = spark.createDataFrame(UPDATES, TABLE_SCHEMA)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(storage, "publish_text", raise_os_error)
        table.upsert(updates_df, "id", keep=["original"])
    assert_same_rows(table.read(), INITIAL_ROWS)
    table.upsert(updates_df, "id", keep=["original"])
    assert_same_rows(table.read(), MERGED)
