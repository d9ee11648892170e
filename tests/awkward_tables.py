"""Small input tables with low-cardinality times and values, so that ties and edge cases are common.

All data, including the malformed messages, is synthetic.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import DAY, HOUR, at, parquet_bytes, build_input_table, ticker

SYMBOLS = (
    ["BTC-USD"] * 5
    + ["ETH-USD"] * 4
    + ["SOL-USD", "ADA-USD", "XRP-USD", "btc-usd", None]
)
SIDES = ["buy", "sell"] * 8 + ["BUY", " buy", "", None]
PRICES = [
    "100",
    "100.0",
    " 1e2 ",
    "110",
    "550",
    "1000",
    "+1300",
    "9000",
    "70000.25",
] * 3
BAD_NUMBERS = ["0", "-1", "NaN", "Infinity", "1,5", "$3", "", None]
BAD_TIMES = [
    "2025-02-30T00:00:00Z",
    "2025-03-03T24:00:00Z",
    "1740960000",
    "soon",
    "",
    None,
]
MALFORMED_MESSAGES = [
    "",
    "  ",
    "null",
    "42",
    '"ping"',
    "[{}]",
    '{"symbol": "BTC',
    "{} x",
    "{}{}",
    "{'a': 1}",
]
FIELDS = ("symbol", "price", "volume", "side", "timestamp")
HOT_TRADE = ("BTC-USD", "9000", "1", "buy", at(DAY + 300).isoformat())


def _random_event_seconds(rng: random.Random) -> float:
    base_seconds = (
        rng.choice([0, 1, 1, 2, 4, 8, 9]) * DAY + rng.choice([0, 0, 1, 23]) * HOUR
    )
    return (
        base_seconds
        + rng.choice([0, 60, 300, 600, 900])
        + rng.choice([0, 0, 0, 1e-6, -1e-6, 0.5])
    )


def _random_trade(rng: random.Random) -> tuple:
    if rng.random() < 1 / 3:
        return HOT_TRADE
    ts = at(_random_event_seconds(rng)).isoformat()
    ts_variants = [ts, ts.replace("+00:00", "Z"), ts[:-6].replace("T", " ")] * 15
    ts_variants += [ts[:10], ts.replace("+00:00", "-08:00"), "1969-12-31T23:59:59.5Z"]
    return (
        rng.choice(SYMBOLS),
        rng.choice(PRICES * 2 + BAD_NUMBERS),
        rng.choice(["1", "2", "1e-8", "0.25", "4e5"] * 12 + BAD_NUMBERS),
        rng.choice(SIDES),
        rng.choice(ts_variants + BAD_TIMES),
    )


def _random_raw_line(rng: random.Random, trade: tuple) -> str:
    if rng.random() < 0.06:
        return rng.choice(MALFORMED_MESSAGES)
    extra_fields = rng.choice(
        [{}] * 8 + [{"Price": 1}, {"origin": {"price": 2}}, {"note": "é }"}]
    )
    return json.dumps(extra_fields | dict(zip(FIELDS, trade)), ensure_ascii=False)


def _random_frame(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([*MALFORMED_MESSAGES, None])
    fields = dict(
        zip(("product_id", "price", "last_size", "side", "time"), _random_trade(rng))
    )
    if rng.random() < 0.3:
        fields[rng.choice([*fields, "type"])] = rng.choice(
            [..., None, "", " ", 0, 0.0, "0", 7]
        )
    return ticker(**fields)


def _build_export_files() -> dict[str, bytes]:
    valid_parquet = parquet_bytes(
        symbol=["BTC-USD", None], price=[1.5, None], volume=[2.0, -1.0]
    )
    return {
        "sound.parquet": valid_parquet,
        "copies/sound.parquet": valid_parquet,
        "copies/_SUCCESS": b"",
        "cut.parquet": valid_parquet[:-5],
        "recased.parquet": parquet_bytes(
            VOLUME=[3], Side=[" buy"], Timestamp=["soon"], new=[True]
        ),
        "text.parquet": parquet_bytes(Price=PRICES + BAD_NUMBERS),
        "no-rows.parquet": parquet_bytes(attempt=pa.array([], pa.int32())),
        "twice.parquet": parquet_bytes(side=["buy"], SIDE=["sell"]),
    }


def _build_models_table() -> pa.Table:
    def build_model_row(model_id, seconds, sides, symbols, prices, threshold):
        one_hot = [1.0, 0.0] + [1.0] + [0.0] * (len(symbols) - 1)
        centers = [[price, 1.0, 0.0, 2.0, *one_hot] for price in prices]
        metadata = {
            "model_id": model_id,
            "saved_at": at(seconds),
            "threshold": threshold,
        }
        return metadata | {
            "side_labels": sides,
            "symbol_labels": symbols,
            "centers": centers,
        }

    return pa.Table.from_pylist(
        [
            build_model_row(2, DAY, ["buy", "sell"], ["ETH-USD"], [500.0], 450.0),
            build_model_row(
                9,
                4 * DAY,
                ["buy", "sell"],
                ["BTC-USD", "ETH-USD"],
                [1e3, 100, 100, -5],
                300.0,
            ),
            build_model_row(
                5, DAY, ["sell", "buy"], ["SOL-USD", "BTC-USD", "X"], [9e3, 1e2], 1000.0
            ),
        ]
    )


def write_all(folder: Path) -> None:
    rng = random.Random(5)
    trades = [_random_trade(rng) for _ in range(900)]
    published_trades = rng.sample(trades, 500) + [
        _random_trade(rng) for _ in range(500)
    ]
    payloads = [_random_raw_line(rng, trade).encode() for trade in published_trades] + [
        None,
        b"\xff{}",
    ]
    rng.shuffle(payloads)
    bodies = ["", "\n", " \r\n\t"] + [
        rng.choice(["\n", "\r\n"]).join(
            _random_raw_line(rng, _random_trade(rng)) for _ in range(40)
        )
        + line_ending
        for line_ending in ("", "\n", "\r\n", "\r")
    ]
    quotes = [
        (
            n,
            rng.choice(SYMBOLS),
            at(_random_event_seconds(rng)),
            rng.choice([99.0, 120.0, 0.0, None]),
            101.0,
        )
        for n in range(120)
    ]
    tables = {
        "raw_trades": [
            (3 * n - 50, at(_random_event_seconds(rng) + HOUR), *trade)
            for n, trade in enumerate(trades)
        ],
        "topic_records": [
            (
                rng.choice([0, 0, 0, 1, 7]),
                37 * n + 5,
                at(_random_event_seconds(rng) + HOUR),
                payload,
            )
            for n, payload in enumerate(payloads)
        ],
        "offset_commits": [
            (1, "stock-consumer-group", 0, 30_000, at(0)),
            (4, "stock-consumer-group", 0, 37 * 400 + 5, at(0)),
            (2, "stock-consumer-group", 1, 10**9, at(5)),
            (3, "Stock-Consumer-Group", 7, 0, at(5)),
            (5, "audit", 0, 37 * 400 + 5, at(5)),
            (6, "audit", 7, 1234, at(5)),
            (7, "elsewhere", 99, 1, at(5)),
        ],
        "ticker_frames": [
            (n, n % 3, at(_random_event_seconds(rng)), _random_frame(rng))
            for n in range(600)
        ],
        "raw_objects": [
            (f"raw/{n}.json", at(n * 9 * HOUR), b) for n, b in enumerate(bodies * 2)
        ],
        "stage_files": [
            (path, at(0), content) for path, content in _build_export_files().items()
        ],
        "index_quotes": quotes
        + quotes[:9]
        + [(999, "BTC-USD", at(DAY), float("nan"), 1.0)],
        "products": [
            ("BTC-USD", "Coin", None, "online", 1.0),
            ("ETH-USD", None, "platform", "online", float("nan")),
            ("XRP-USD", "Other", "payments", "online", None),
            ("SOL-USD", "Resting", "platform", "Online", 0.0),
            ("ada-usd", "Misspelt", None, None, None),
        ],
        "market_notices": [
            (n, rng.choice(SYMBOLS), rng.choice(["news", None]), start, end, "headline")
            for n in range(60)
            for start, end in [
                [
                    rng.choice([None] + [at(_random_event_seconds(rng))] * 6)
                    for _ in "se"
                ]
            ]
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(build_input_table(name, rows), folder / f"{name}.parquet")
    pq.write_table(_build_models_table(), folder / "saved_models.parquet")
