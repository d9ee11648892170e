"""Parsing of exchange ticker frames into trades, with reporting on skipped and failed frames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradewatch import defaults
from tradewatch.bounded import broadcast_if_small
from tradewatch.functions.clock import MICROS_PER_SECOND, MINUTE, period_index
from tradewatch.functions.literals import identifier, is_in, text
from tradewatch.functions.messages import STRING_MARKER, mark_strings
from tradewatch.functions.values import parse_number
from tradewatch.operators.columns import aggregate, compute_once
from tradewatch.operators.decoding import decode_objects

# Required ticker fields. If several are missing, the first in this order is reported.
TICKER_FIELDS = ("product_id", "price", "last_size", "side", "time")
HAS_FAILED = is_in("outcome", ("malformed", "missing_field", "bad_number"))

# All of Spark's string representations of a JSON numeric zero.
_ZEROS = ("0", "-0", "0.0", "-0.0")
_RAW_ZERO_PATTERN = text(r"\A-?0(\.0+)?([eE].*)?\z")

Subscription = Sequence[str] | DataFrame | None


def classify_frames(frames: DataFrame) -> DataFrame:
    """Parse each `payload`, adding the five trade fields, `outcome` and any invalid `field_name`.

    The outcome is the first match among `malformed`, `not_ticker`, `missing_field` (absent,
    null, empty or an unquoted zero), `bad_number` and `trade`. Values are not validated here,
    so that the raw zone records what the exchange actually sent.
    """
    decoded = decode_objects(frames, "payload", ("type", *TICKER_FIELDS))

    # Reparse only the rare frames that contain a zero, to check whether the zero was quoted.
    marked_fields = {
        field: identifier(STRING_MARKER + field) for field in TICKER_FIELDS
    }
    schema = text(", ".join(f"{name} string" for name in marked_fields.values()))
    has_zero = " OR ".join(
        f"`{field}` RLIKE {_RAW_ZERO_PATTERN}" for field in TICKER_FIELDS
    )
    reparsed = decoded.selectExpr(
        "*",
        f"IF({has_zero}, from_json({mark_strings('payload')}, {schema}), NULL) AS _marked",
    )
    missing_field_cases = " ".join(
        f"WHEN coalesce(`{field}`, '') = '' OR {is_in('_marked.' + name, _ZEROS)} THEN '{field}'"
        for field, name in marked_fields.items()
    )
    checked = compute_once(
        reparsed,
        _missing=f"CASE {missing_field_cases} END",
        price=parse_number("price"),
        volume=parse_number("last_size"),
    )
    return checked.selectExpr(
        *map(identifier, frames.columns),
        "product_id AS symbol",
        "price",
        "volume",
        "side",
        "`time` AS `timestamp`",
        """CASE
            WHEN NOT is_object THEN 'malformed'
            WHEN type IS DISTINCT FROM 'ticker' THEN 'not_ticker'
            WHEN _missing IS NOT NULL THEN 'missing_field'
            WHEN price IS NULL OR volume IS NULL THEN 'bad_number'
            ELSE 'trade'
        END AS outcome""",
        """CASE
            WHEN type IS DISTINCT FROM 'ticker' THEN NULL
            WHEN _missing IS NOT NULL THEN _missing
            WHEN price IS NULL THEN 'price'
            WHEN volume IS NULL THEN 'last_size'
        END AS field_name""",
    )


def apply_subscription(
    classified: DataFrame, products: Subscription = defaults.SYMBOLS
) -> DataFrame:
    """Set the outcome to `unsubscribed` for trades whose symbol is not in `products`.

    `products` is a list of symbols, a DataFrame with a `symbol` column, or None for all products.
    """
    if products is None:
        return classified
    if isinstance(products, DataFrame):
        subscribed_symbols = products.selectExpr("symbol", "true AS _wanted").distinct()
        matched = classified.join(
            broadcast_if_small(subscribed_symbols), "symbol", "left"
        )
    else:
        matched = classified.selectExpr("*", f"{is_in('symbol', products)} AS _wanted")
    return matched.selectExpr(
        "* EXCEPT (outcome, _wanted)",
        "IF(outcome = 'trade' AND _wanted IS NOT TRUE, 'unsubscribed', outcome) AS outcome",
    )


def get_failed_frames(frames: DataFrame) -> DataFrame:
    """Return frames that fail to parse, for any product, with their `reason` and `field_name`."""
    failed = classify_frames(frames).filter(HAS_FAILED)
    return failed.selectExpr(
        "frame_id", "received_at", "outcome AS reason", "field_name", "payload"
    )


def outcomes_by_connection(
    frames: DataFrame, products: Subscription = defaults.SYMBOLS
) -> DataFrame:
    """Return the frame count, share and time range for each connection and outcome."""
    counts = aggregate(
        apply_subscription(classify_frames(frames), products),
        ["connection_id", "outcome"],
        frames="count(*)",
        first_received_at="min(received_at)",
        last_received_at="max(received_at)",
    )
    return counts.selectExpr(
        "connection_id",
        "outcome",
        "frames",
        "frames / sum(frames) OVER (PARTITION BY connection_id) AS frame_share",
        "first_received_at",
        "last_received_at",
    )


def find_ticker_gaps(
    frames: DataFrame, threshold_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between consecutive tickers of a product.

    Such a gap cannot fit inside a period of that length, so frames are pre-aggregated to each
    period's first and last timestamp. Even a hot product then has only one row per period to sort.
    """
    tickers = decode_objects(frames, "payload", ("type", "product_id")).filter(
        "type = 'ticker' AND product_id != ''"
    )
    periods = aggregate(
        tickers,
        [
            "product_id AS symbol",
            f"{period_index('received_at', threshold_seconds)} AS period",
        ],
        first_at="min(received_at)",
        last_at="max(received_at)",
    )
    gaps = periods.selectExpr(
        "symbol",
        "lag(last_at) OVER (PARTITION BY symbol ORDER BY period) AS silent_from",
        "first_at AS silent_until",
    )
    gap_micros = "(unix_micros(silent_until) - unix_micros(silent_from))"
    return gaps.filter(
        f"{gap_micros} > {threshold_seconds * MICROS_PER_SECOND}"
    ).selectExpr("*", f"{gap_micros} / {MICROS_PER_SECOND} AS silent_seconds")
