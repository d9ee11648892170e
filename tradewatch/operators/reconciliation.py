"""Reconcile the topic with the raw zone to detect duplicate, missing and late trades.

Trades have no ID, so they are compared by value, and duplicates are counted rather than paired.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.functions.clock import HOUR, MICROS_PER_SECOND, floor_div, utc_date
from tradewatch.operators.analytics import CHART_ACCURACY
from tradewatch.operators.columns import aggregate

TRADE_KEY = ("symbol", "side", "price", "volume", "ts")
OFFSETS_PER_BLOCK = 4096


def find_duplicate_trades(landed: DataFrame) -> DataFrame:
    """Return each duplicated trade with its number of copies and first and last landing times."""
    trade_counts = aggregate(
        landed,
        TRADE_KEY,
        first_line_id="min(line_id)",
        copies="count(*)",
        first_landed_at="min(landed_at)",
        last_landed_at="max(landed_at)",
    )
    return trade_counts.filter("copies > 1").selectExpr(
        "first_line_id", "* EXCEPT (first_line_id)"
    )


def landing_delays(landed: DataFrame, late_threshold_seconds: int = HOUR) -> DataFrame:
    """Compute p50, p99 and maximum ingestion delay in microseconds per landing date and symbol."""
    delays = landed.selectExpr("*", "unix_micros(landed_at) - unix_micros(ts) AS delay")
    percentiles = f"percentile_approx(delay, array(0.5D, 0.99D), {CHART_ACCURACY})"
    return aggregate(
        delays,
        [f"{utc_date('landed_at')} AS landed_date", "symbol"],
        trades="count(*)",
        late_trades=f"count_if(delay > {late_threshold_seconds * MICROS_PER_SECOND}L)",
        p50_delay_us=f"{percentiles}[0]",
        p99_delay_us=f"{percentiles}[1]",
        max_delay_us="max(delay)",
    )


def _filter_to_published_range(landed: DataFrame, published: DataFrame) -> DataFrame:
    """Filter `landed` to the topic's time range: the topic retains days, the raw zone years."""
    time_range = published.selectExpr(
        "struct(min(ts) AS first_ts, max(ts) AS last_ts)"
    ).scalar()
    return landed.filter(
        F.col("ts").between(time_range["first_ts"], time_range["last_ts"])
    )


def reconcile(published: DataFrame, landed: DataFrame) -> DataFrame:
    """Count published trades and their landed, missing and surplus copies per date and symbol.

    `published` is scanned twice; one scan only computes its time range.
    """
    combined = published.selectExpr(*TRADE_KEY, "true AS on_topic").unionByName(
        _filter_to_published_range(landed, published).selectExpr(
            *TRADE_KEY, "false AS on_topic"
        )
    )
    counts = aggregate(
        combined, TRADE_KEY, sent="count_if(on_topic)", kept="count_if(NOT on_topic)"
    )
    return aggregate(
        counts.filter("sent > 0"),
        [f"{utc_date('ts')} AS trade_date", "symbol"],
        topic_trades="sum(sent)",
        landed_trades="sum(least(sent, kept))",
        missing_trades="sum(greatest(sent - kept, 0))",
        surplus_trades="sum(greatest(kept - sent, 0))",
    )


def find_missing_trades(
    published: DataFrame, landed: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return published records that never landed. Among duplicates, the earliest count as landed.

    Duplicates are pre-aggregated per offset block, and only a trade's blocks are sorted. A trade
    that was resent a million times contributes only a few hundred rows to its window partition.
    """
    block_key = ["partition_id", "block"]
    records = published.selectExpr(
        "*", f"{floor_div('record_offset', offsets_per_block)} AS block"
    )
    combined = records.selectExpr(*TRADE_KEY, *block_key).unionByName(
        _filter_to_published_range(landed, published).selectExpr(*TRADE_KEY),
        allowMissingColumns=True,
    )
    # Landed rows have a null block, so they sort first and start the running sum below zero.
    partition_clause = f"PARTITION BY {', '.join(TRADE_KEY)}"
    incomplete_blocks = (
        aggregate(
            combined, [*TRADE_KEY, *block_key], change="sum(IF(block IS NULL, -1, 1))"
        )
        .selectExpr(
            "*",
            f"sum(change) OVER ({partition_clause} ORDER BY partition_id, block) AS lacking",
        )
        .filter("lacking > 0")
        .drop("change")
    )
    reverse_rank = f"row_number() OVER ({partition_clause}, partition_id, block ORDER BY record_offset DESC)"
    return (
        records.join(incomplete_blocks, [*TRADE_KEY, *block_key])
        .selectExpr("*", f"{reverse_rank} AS from_end")
        .filter("from_end <= lacking")
        .select(*published.columns)
    )
