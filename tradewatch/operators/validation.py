"""Validation rules for raw trades, and reports on rejected rows.

Raw trades hold the five trade fields as strings. Other columns pass through unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tradewatch import defaults
from tradewatch.bounded import broadcast_if_small
from tradewatch.functions.clock import utc_date
from tradewatch.functions.literals import identifier, is_in
from tradewatch.functions.messages import TRADE_FIELDS
from tradewatch.functions.values import parse_timestamp, parse_number
from tradewatch.operators.columns import aggregate, compute_once
from tradewatch.operators.decoding import decode_records

CLEAN_FIELDS = (*TRADE_FIELDS, "ts")


@dataclass(frozen=True)
class ValidationRules:
    """Rules that a clean trade must satisfy. With `symbols=None`, any non-null symbol passes."""

    symbols: Sequence[str] | None = defaults.SYMBOLS
    sides: Sequence[str] = defaults.SIDES

    def conditions(self) -> dict[str, str]:
        """Return each rule's predicate on a typed trade, in reporting order. Null is a failure."""
        allow_any_symbol = self.symbols is None
        return {
            "timestamp": "ts IS NOT NULL",
            "price": "price > 0",
            "volume": "volume > 0",
            "side": is_in("side", self.sides),
            "symbol": (
                "symbol IS NOT NULL"
                if allow_any_symbol
                else is_in("symbol", self.symbols)
            ),
        }

    def all_hold(self) -> str:
        """Return a predicate that is true when a typed trade passes every rule."""
        return " AND ".join(self.conditions().values())


DEFAULT_RULES = ValidationRules()


def enforce_types(raw: DataFrame) -> DataFrame:
    """Parse `price` and `volume` as doubles and add `ts`. Unparseable values become null."""
    return compute_once(
        raw,
        price=parse_number("price"),
        volume=parse_number("volume"),
        ts=parse_timestamp("`timestamp`"),
    )


def clean(raw: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """Return typed trades that pass every rule. Duplicates are kept, as each may be a real trade."""
    passthrough_cols = [name for name in raw.columns if name not in CLEAN_FIELDS]
    valid_trades = enforce_types(raw).filter(rules.all_hold())
    return valid_trades.selectExpr(*map(identifier, (*passthrough_cols, *CLEAN_FIELDS)))


def clean_records(
    records: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Decode topic records into clean trades, keeping their partition, offset and arrival time."""
    return clean(decode_records(records).drop("payload", "message", "is_object"), rules)


def online_products(products: DataFrame) -> DataFrame:
    """Return the products that are currently tradable."""
    return products.filter("listing_status = 'online'")


def clean_by_listing(
    raw: DataFrame, products: DataFrame, previous_rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Clean trades against the product list, requiring an online product and its minimum volume.

    `newly_accepted` marks the trades that `previous_rules` would reject.
    """
    min_sizes = online_products(products).selectExpr(
        "symbol", "coalesce(nanvl(min_size, 0D), 0D) AS _min_size"
    )
    trades = clean(raw, replace(previous_rules, symbols=None))
    return (
        trades.join(broadcast_if_small(min_sizes), "symbol")
        .filter("volume >= _min_size")
        .selectExpr(
            *map(identifier, trades.columns),
            f"NOT ({previous_rules.conditions()['symbol']}) AS newly_accepted",
        )
    )


def _failed_rules(rules: ValidationRules) -> str:
    """Build one expression per rule, giving its name if the typed trade fails it, else null."""
    return ", ".join(
        f"IF({predicate}, NULL, '{name}')"
        for name, predicate in rules.conditions().items()
    )


def get_rejected_rows(
    raw: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Return the original raw rows that `clean` rejects, adding `failed_rules` and `first_rule`."""
    typed = enforce_types(raw.selectExpr("*", "price AS _price", "volume AS _volume"))
    original_cols = [
        f"_{name} AS {name}" if name in ("price", "volume") else identifier(name)
        for name in raw.columns
    ]
    return typed.filter(f"({rules.all_hold()}) IS NOT TRUE").selectExpr(
        *original_cols,
        f"array_compact(array({_failed_rules(rules)})) AS failed_rules",
        f"coalesce({_failed_rules(rules)}) AS first_rule",
    )


def daily_report(raw: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """Count raw rows, rejected rows (by first failed rule) and clean rows per `landed_at` date."""
    validation_results = enforce_types(raw).selectExpr(
        f"{utc_date('landed_at')} AS landed_date",
        f"coalesce({_failed_rules(rules)}) AS first_rule",
    )
    counts = aggregate(
        validation_results,
        ["landed_date"],
        raw_rows="count(*)",
        **{
            f"bad_{name}": f"count_if(first_rule = '{name}')"
            for name in rules.conditions()
        },
        clean_rows="count_if(first_rule IS NULL)",
    )
    return counts.selectExpr("*", "clean_rows / raw_rows AS clean_share")
