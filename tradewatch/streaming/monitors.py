"""Maintain tables of running aggregates from a stream of scored trades.

Trades can arrive days late, so bounding state with a watermark would change the results. The stored
table serves as the state instead: each micro-batch is aggregated and upserted into the affected
dates, leaving other dates untouched. `write_closed_windows` is the watermarked alternative.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tradewatch.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_start,
    add_seconds,
    utc_date,
)
from tradewatch.operators.columns import aggregate
from tradewatch.operators.scoring import filter_anomalies
from tradewatch.sources import storage
from tradewatch.sources.daily_table import DailyTable
from tradewatch.sources.sinks import batch_sink, file_sink
from tradewatch.workspace import cached

WINDOW_DURATION = 5 * MINUTE
ALLOWED_LATENESS = HOUR
BURST_GAP = 5 * MINUTE


def _get_daily_table(spark: SparkSession, folder: str) -> DailyTable:
    return DailyTable(spark, folder, "trade_date")


def _upsert_aggregates(
    df: DataFrame,
    folder: str,
    keys: Sequence[str],
    metrics: Mapping[str, tuple[str, str]],
) -> DataStreamWriter:
    """Upsert `metrics` grouped by `keys`, each a running `sum`, `min` or `max` of an expression.

    The table records the last applied micro-batch ID, which makes retries idempotent.
    """
    metric_inputs = df.selectExpr(
        *keys, *(f"{expr} AS {name}" for name, (_, expr) in metrics.items())
    )
    agg_exprs = {name: f"{agg_func}({name})" for name, (agg_func, _) in metrics.items()}
    _get_daily_table(df.sparkSession, folder).create_if_absent(
        aggregate(metric_inputs, keys, **agg_exprs).schema
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table = _get_daily_table(batch.sparkSession, folder)
        version = table.version()
        if version.batch_id == batch_id:
            return
        updates = aggregate(batch, keys, **agg_exprs)
        if not version.folders:
            table.replace_dates(updates, batch_id)
            return
        with cached(updates):
            combined = table.read_dates_of(updates).unionByName(updates)
            table.replace_dates(aggregate(combined, keys, **agg_exprs), batch_id)

    return batch_sink(metric_inputs, folder, upsert)


def update_dashboard(scored: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert one row per symbol and trade date. Partition and offset break ties for the last trade."""
    return _upsert_aggregates(
        scored.selectExpr("*", f"{utc_date('ts')} AS trade_date"),
        folder,
        ["symbol", "trade_date"],
        {
            "trades": ("sum", "1"),
            "total_volume": ("sum", "volume"),
            "anomalies": ("sum", "anomaly_prediction"),
            "max_score": ("max", "anomaly_score"),
            "last_trade": ("max", "struct(ts, partition_id, record_offset, price)"),
        },
    )


def read_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current rows of the table maintained by `update_dashboard`."""
    daily_metrics = _get_daily_table(spark, folder).read()
    return daily_metrics.selectExpr(
        "* EXCEPT (last_trade)",
        "last_trade.ts AS last_ts",
        "last_trade.price AS last_price",
    )


def update_windows(
    scored: DataFrame,
    folder: str,
    duration: int = WINDOW_DURATION,
    allowed_lateness: int = ALLOWED_LATENESS,
) -> DataStreamWriter:
    """Upsert metrics per symbol and tumbling window of `duration` seconds.

    A trade that reached the topic more than `allowed_lateness` seconds after its window ended counts
    only towards `late_trades`. Lateness is per trade and independent of micro-batch boundaries.
    """
    windowed = scored.selectExpr(
        "*", f"{period_start('ts', duration)} AS window_start"
    ).selectExpr(
        "*",
        f"{add_seconds('window_start', duration)} AS window_end",
        f"{utc_date('window_start')} AS trade_date",
        f"appended_at <= {add_seconds('window_start', duration + allowed_lateness)} AS in_time",
    )
    return _upsert_aggregates(
        windowed,
        folder,
        ["symbol", "window_start", "window_end", "trade_date"],
        {
            "trades": ("sum", "int(in_time)"),
            "anomalies": ("sum", "IF(in_time, anomaly_prediction, 0)"),
            "max_score": ("max", "IF(in_time, anomaly_score, NULL)"),
            "late_trades": ("sum", "int(NOT in_time)"),
        },
    )


def read_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current `update_windows` metrics for windows with at least one on-time trade."""
    return (
        _get_daily_table(spark, folder)
        .read()
        .filter("trades > 0")
        .drop("trade_date", "late_trades")
    )


def count_late_trades(spark: SparkSession, folder: str) -> int:
    """Count the trades that `update_windows` has excluded as late so far."""
    return (
        _get_daily_table(spark, folder)
        .read()
        .selectExpr("coalesce(sum(late_trades), 0)")
        .first()[0]
    )


def update_bursts(
    scored: DataFrame, folder: str, gap: int = BURST_GAP
) -> DataStreamWriter:
    """Upsert partial aggregates for bursts: sessions of anomalies at most `gap` seconds apart.

    Anomalies in the same `gap`-second period always belong to the same burst, so one row per
    symbol and period is enough, regardless of how many anomalies arrive or how late they are.
    """
    anomalies = filter_anomalies(scored).selectExpr(
        "*", f"{period_start('ts', gap)} AS period_start"
    )
    return _upsert_aggregates(
        anomalies.selectExpr(
            "*", f"{utc_date('period_start')} AS trade_date", f"{gap}L AS gap"
        ),
        folder,
        ["symbol", "period_start", "trade_date", "gap"],
        {
            "first_ts": ("min", "ts"),
            "last_ts": ("max", "ts"),
            "anomalies": ("sum", "1"),
            "total_volume": ("sum", "volume"),
            "max_score": ("max", "anomaly_score"),
        },
    )


def read_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the stored periods into one row per burst, including bursts that are still open."""
    window_spec = "OVER (PARTITION BY symbol ORDER BY period_start)"
    micros_since_previous = (
        f"unix_micros(first_ts) - unix_micros(lag(last_ts) {window_spec})"
    )
    sessionized = (
        _get_daily_table(spark, folder)
        .read()
        .selectExpr(
            "*", f"{micros_since_previous} > gap * {MICROS_PER_SECOND} AS starts_burst"
        )
        .selectExpr("*", f"count_if(starts_burst) {window_spec} AS burst")
    )
    return aggregate(
        sessionized,
        ["symbol", "burst"],
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        anomalies="sum(anomalies)",
        total_volume="sum(total_volume)",
        max_score="max(max_score)",
    ).drop("burst")


def write_closed_windows(
    scored: DataFrame,
    path: str,
    checkpoint: str,
    duration: int = WINDOW_DURATION,
    allowed_lateness: int = ALLOWED_LATENESS,
) -> DataStreamWriter:
    """Append each window's final metrics once, for consumers that cannot handle updates.

    A window closes once a trade `allowed_lateness` seconds past its end has been seen. Later trades
    for that window are dropped, as are any from before 1970. Event time is capped at arrival time,
    so a single skewed clock cannot advance the watermark and close every window early.
    """
    events = scored.selectExpr("*", "least(ts, appended_at) AS event_time")
    windows = aggregate(
        events.withWatermark("event_time", f"{allowed_lateness} seconds"),
        ["symbol", f"window(event_time, '{duration} seconds') AS window"],
        trades="count(*)",
        anomalies="sum(anomaly_prediction)",
        max_score="max(anomaly_score)",
    )
    flattened = windows.selectExpr(
        "symbol",
        "window.start AS window_start",
        "window.end AS window_end",
        "* EXCEPT (symbol, window)",
    )
    storage.create_directory(scored.sparkSession, path)
    return file_sink(flattened, path, checkpoint)


def read_closed_windows(spark: SparkSession, path: str) -> DataFrame:
    """Read the windows appended by `write_closed_windows`."""
    return spark.read.schema(
        "symbol string, window_start timestamp, window_end timestamp, trades bigint,"
        " anomalies bigint, max_score double"
    ).parquet(path)
