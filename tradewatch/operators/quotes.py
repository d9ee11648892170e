"""As-of join of trades with external quotes.

Trades and quotes are merged in time order within short periods, each seeded with the last quote
from earlier periods. A period with many quotes is split into seconds. One with many trades is
salted, with its quotes replicated to every bucket. This keeps skew on either side from overloading
a single task.
"""

from pyspark.sql import DataFrame

from tradewatch.bounded import broadcast_if_small
from tradewatch.functions.clock import DAY, MINUTE, period_start
from tradewatch.functions.literals import identifier
from tradewatch.operators.columns import aggregate
from tradewatch.workspace import materialize

PERIOD = 5 * MINUTE
MIN_ROWS_TO_SPLIT = 10_000
SALT_BUCKETS_PER_TASK = 8

_PERIOD_KEY = ["symbol", "_period"]

# Aggregate field by field, because `max` over whole structs would force a sort-based aggregation.
_LAST_QUOTE = """struct(
    max(_quote.quoted_at) AS quoted_at,
    max_by(_quote.quote_id, _quote.quoted_at) AS quote_id,
    max_by(_quote.mid_price, _quote.quoted_at) AS mid_price
)"""


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate valid quotes by symbol and timestamp, keeping the highest ID's `mid_price`."""
    valid_quotes = quotes.filter(
        "symbol IS NOT NULL AND quoted_at IS NOT NULL"
        " AND bid > 0 AND bid < double('inf') AND ask > 0 AND ask < double('inf')"
    )
    return aggregate(
        valid_quotes,
        ["symbol", "quoted_at"],
        quote_id="max(quote_id)",
        mid_price="max_by((bid + ask) / 2, quote_id)",
    )


def _assign_periods(
    trades: DataFrame, quotes: DataFrame, period_seconds: int, min_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Add the `_period` start to both sides, using one-second periods where quotes are dense."""
    period_expr = f"{period_start('ts', period_seconds)} AS _period"
    quote_density = aggregate(
        quotes, ["symbol", period_expr], _is_dense=f"count(*) > {min_rows}"
    )
    dense_periods = broadcast_if_small(quote_density.filter("_is_dense"))

    def with_period(df: DataFrame) -> DataFrame:
        joined = df.selectExpr("*", period_expr).join(
            dense_periods, _PERIOD_KEY, "left"
        )
        return joined.selectExpr(
            "* EXCEPT (_period, _is_dense)",
            f"IF(_is_dense, {period_start('ts', 1)}, _period) AS _period",
        )

    return with_period(trades), with_period(quotes)


def _summarize_periods(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each period's `_day`, its `trades` and `quotes` counts, and its `closing` quote."""
    events = trades.selectExpr(*_PERIOD_KEY, "NULL AS _quote").union(
        quotes.select(*_PERIOD_KEY, "_quote")
    )
    periods = aggregate(
        events,
        _PERIOD_KEY,
        trades="count_if(_quote IS NULL)",
        quotes="count(_quote)",
        closing=f"IF(count(_quote) = 0, NULL, {_LAST_QUOTE})",
    )
    return periods.selectExpr("*", f"{period_start('_period', DAY)} AS _day")


def _get_opening_quotes(periods: DataFrame) -> DataFrame:
    """Return the last `_quote` before each period that has trades.

    Quotes are forward-filled within each day, and across days using one row per day.
    """
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    overnight_quotes = aggregate(
        periods, ["symbol", "_day"], closing="max(closing)"
    ).selectExpr(
        "* EXCEPT (closing)",
        f"last(closing, true) OVER (PARTITION BY symbol ORDER BY _day {frame}) AS overnight",
    )
    intraday_quote = (
        f"last(closing, true) OVER (PARTITION BY symbol, _day ORDER BY _period {frame})"
    )
    return (
        periods.join(overnight_quotes, ["symbol", "_day"])
        .selectExpr(
            *_PERIOD_KEY, "trades", f"coalesce({intraday_quote}, overnight) AS _quote"
        )
        .filter("trades > 0 AND _quote IS NOT NULL")
        .selectExpr(*_PERIOD_KEY, "_quote", "_quote.quoted_at AS ts")
    )


def _find_skewed_periods(periods: DataFrame, min_rows: int) -> DataFrame:
    """Return the periods large enough to skew a task, with their salt bucket count as `_slices`.

    The bucket count is capped so that a period's replicated quotes never outnumber its trades.
    """
    num_tasks = int(periods.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_size = periods.selectExpr(
        f"sum(trades) div {num_tasks * SALT_BUCKETS_PER_TASK}"
    ).scalar()
    bucket_counts = periods.withColumn("fair_size", target_size).selectExpr(
        *_PERIOD_KEY,
        f"int(ceil(trades / greatest(quotes, fair_size, {min_rows}))) AS _slices",
    )
    return bucket_counts.filter("_slices > 1")


def with_latest_quote(
    trades: DataFrame,
    quotes: DataFrame,
    id_column: str = "line_id",
    period_seconds: int = PERIOD,
    min_rows_to_split: int = MIN_ROWS_TO_SPLIT,
) -> DataFrame:
    """Add the symbol's latest valid quote at or before `ts`, however old, and the `price_ratio`.

    Trades without a matching quote are kept with nulls. `quotes` is cleaned once and materialized;
    `trades` is scanned twice.
    """
    valid_quotes = materialize(clean_quotes(quotes)).selectExpr(
        "symbol", "quoted_at AS ts", "struct(quoted_at, quote_id, mid_price) AS _quote"
    )
    period_trades, period_quotes = _assign_periods(
        trades, valid_quotes, period_seconds, min_rows_to_split
    )
    periods = materialize(_summarize_periods(period_trades, period_quotes))
    skewed_periods = broadcast_if_small(
        _find_skewed_periods(periods, min_rows_to_split)
    )

    quote_salt_expr = "explode(sequence(0, coalesce(_slices, 1) - 1)) AS _slice"
    trade_salt_expr = (
        f"pmod(hash({identifier(id_column)}), coalesce(_slices, 1)) AS _slice"
    )
    salted_trades, salted_quotes = (
        df.join(skewed_periods, _PERIOD_KEY, "left").selectExpr(
            "* EXCEPT (_slices)", salt_expr
        )
        for df, salt_expr in (
            (period_trades, trade_salt_expr),
            (period_quotes.unionByName(_get_opening_quotes(periods)), quote_salt_expr),
        )
    )
    merged = salted_trades.unionByName(
        salted_quotes, allowMissingColumns=True
    ).selectExpr(
        "*",
        "last(_quote, true) OVER (PARTITION BY symbol, _period, _slice ORDER BY ts, _quote IS NULL"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _latest",
    )
    return merged.filter("_quote IS NULL").selectExpr(
        *map(identifier, trades.columns),
        "_latest.quote_id",
        "_latest.quoted_at",
        "_latest.mid_price",
        "price / _latest.mid_price AS price_ratio",
    )
