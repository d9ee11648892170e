"""Builders for small test inputs. All trades, messages and corrupt files are synthetic."""

import io
import itertools
import json
import os
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tradewatch.model import FeatureSpace, Model
from tradewatch.sources.tables import SCHEMAS

MONDAY = datetime(2025, 3, 3, tzinfo=UTC)
HOUR, DAY = 3600, 86400
CLEAN_TRADE = "line_id long, symbol string, side string, price double, volume double, ts timestamp"

# Two centers that differ only in price. Only trades far from both 100 and 1000 are flagged.
SIMPLE_MODEL = Model(
    FeatureSpace(("buy", "sell"), ("BTC-USD", "ETH-USD")),
    [(100, 1, 0, 2, 1, 0, 1, 0), (1000, 1, 0, 2, 1, 0, 1, 0)],
    threshold=200,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_file_counter = itertools.count()


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after midnight UTC on `MONDAY`."""
    return MONDAY + timedelta(seconds=seconds)


def message(
    seconds: float = 0, price=100.0, volume=1.0, symbol="BTC-USD", side="buy"
) -> str:
    fields = {"symbol": symbol, "price": price, "volume": volume, "side": side}
    return json.dumps(fields | {"timestamp": at(seconds).isoformat()})


def record(
    offset: int, payload: str | bytes | None, partition=0, seconds: float = 0
) -> tuple:
    return (
        partition,
        offset,
        at(seconds),
        payload.encode() if isinstance(payload, str) else payload,
    )


def ticker(**changes) -> str:
    """Build a ticker frame from valid defaults overridden by `changes`; `...` omits a field."""
    fields = {
        "type": "ticker",
        "product_id": "BTC-USD",
        "price": "100.5",
        "last_size": "2",
    }
    fields |= {"side": "buy", "time": "2025-03-03T00:00:00Z"} | changes
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ...}
    )


def build_input_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from `rows` using the named input table's schema."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def append_stream_file(folder: Path, table_name: str, rows: list[tuple]) -> str:
    """Add a Parquet file to a stream's source directory, with a later mtime than all previous files."""
    folder.mkdir(parents=True, exist_ok=True)
    file_index = next(_file_counter)
    temp_path = folder / f"_delivery-{file_index}"
    pq.write_table(build_input_table(table_name, rows), temp_path)
    os.utime(temp_path, (time.time() + file_index,) * 2)
    temp_path.rename(folder / f"delivery-{file_index}.parquet")
    return str(folder)


def parquet_bytes(**columns) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def remove_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between the sink write and the commit."""
    last_batch_id = max(
        int(file.name)
        for file in (checkpoint_dir / "commits").iterdir()
        if file.name.isdigit()
    )
    for file in (checkpoint_dir / "commits").iterdir():
        if file.name.lstrip(".").split(".")[0] == str(last_batch_id):
            file.unlink()
