"""Analytics queries on trades scored by the latest saved model."""

from pyspark.sql import DataFrame, SparkSession

from tradewatch.operators import analytics, enrichment, evaluation, ranking
from tradewatch.operators.market_context import with_market_context
from tradewatch.operators.quotes import with_latest_quote
from tradewatch.operators.scoring import score
from tradewatch.operators.validation import clean
from tradewatch.plans import inputs
from tradewatch.plans.scoring import score_saved_model
from tradewatch.sources import tables
from tradewatch.streaming import monitors, run
from tradewatch.workspace import materialize, generate_run_subdir_path


def _scored_prices(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    scored = inputs.scored_trades(spark, data_dir)
    return scored.selectExpr(
        "line_id", "symbol", "ts", "price", *columns, "anomaly_prediction"
    )


def ranked_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all flagged trades by descending anomaly score."""
    return ranking.rank_anomalies(score_saved_model(spark, data_dir), "line_id").drop(
        "anomaly_prediction"
    )


def top_anomalies_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten highest-scoring anomalies per symbol and day."""
    return ranking.top_per_day(inputs.scored_trades(spark, data_dir)).selectExpr(
        "symbol",
        "trade_date",
        "day_rank",
        "line_id",
        "ts",
        "side",
        "price",
        "volume",
        "anomaly_score",
    )


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's summary metrics, per cluster and overall."""
    return analytics.summarize_clusters(inputs.scored_trades(spark, data_dir))


def symbol_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare symbols by activity, price range and anomaly rate."""
    return analytics.summarize_by_symbol(inputs.scored_trades(spark, data_dir))


def time_of_day_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise anomalies by hour of day, per weekday and across the whole week."""
    return analytics.summarize_by_time_of_day(inputs.scored_trades(spark, data_dir))


def symbol_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute candles per symbol, annotated with their anomalies."""
    return analytics.build_candles(inputs.scored_trades(spark, data_dir))


def score_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly score quantiles per symbol and day."""
    return analytics.daily_score_quantiles(inputs.scored_trades(spark, data_dir))


def anomaly_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track trades, anomalies and max score per symbol in one-hour windows sliding by 15 minutes."""
    return analytics.sliding_window_stats(inputs.scored_trades(spark, data_dir))


def anomaly_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a symbol's hourly anomaly rate exceeds three times the preceding day's rate."""
    return analytics.rate_alerts(inputs.scored_trades(spark, data_dir))


def anomaly_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group a symbol's anomalies into incidents, so that one market event raises one alert."""
    output_dir = generate_run_subdir_path(spark, "bursts")
    trades = clean(inputs.raw_trade_stream(spark, data_dir))
    run(
        monitors.update_bursts(
            score(trades, inputs.load_latest_model(spark, data_dir)), output_dir
        )
    )
    return monitors.read_bursts(spark, output_dir)


def enrich_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich scored trades with product details, keeping trades in unlisted products."""
    products = tables.read_table(spark, data_dir, "products")
    return enrichment.with_products(
        _scored_prices(spark, data_dir, "volume", "anomaly_score"), products
    )


def enrich_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join trades to external index quotes, to distinguish bad prints from market moves."""
    quotes = tables.read_table(spark, data_dir, "index_quotes")
    return with_latest_quote(_scored_prices(spark, data_dir), quotes)


def evaluate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well scores and flags detect trades priced over 10% off the external index."""
    quotes = tables.read_table(spark, data_dir, "index_quotes")
    return evaluation.evaluate(
        with_latest_quote(_scored_prices(spark, data_dir, "anomaly_score"), quotes)
    )


def anomalies_during_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the anomalous trades within each market notice's time range."""
    notices = tables.read_table(spark, data_dir, "market_notices")
    return enrichment.count_trades_during_notices(
        inputs.scored_trades(spark, data_dir), notices
    )


def anomaly_market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each anomaly with its symbol's trading activity over the preceding five minutes."""
    enriched = with_market_context(
        materialize(_scored_prices(spark, data_dir, "volume", "anomaly_score"))
    )
    return enriched.selectExpr("line_id", "* EXCEPT (line_id, anomaly_prediction)")
