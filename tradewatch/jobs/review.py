"""Jobs that review a table of scored trades, ranking its anomalies and alerting on new ones."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradewatch import defaults
from tradewatch.functions.literals import identifier, is_in
from tradewatch.operators.ranking import rank_anomalies
from tradewatch.operators.scoring import filter_anomalies
from tradewatch.sources import storage


def _review_folder(alerts_path: str, index: int) -> str:
    return f"{alerts_path}/alerted_in={index + 1}"


def read_watched_anomalies(
    spark: SparkSession, table: str, symbols: Sequence[str]
) -> DataFrame:
    """Read the anomalies in `table` whose symbol exactly matches one of `symbols`."""
    return filter_anomalies(spark.table(table)).filter(is_in("symbol", symbols))


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Read the alert log: each alerted trade with its 1-based review number, `alerted_in`."""
    return spark.read.parquet(alerts_path)


def review(
    spark: SparkSession,
    table: str,
    alerts_path: str,
    symbols: Sequence[str] = defaults.SYMBOLS,
    id_column: str = "line_id",
    candidates: DataFrame | None = None,
    known_reviews: int = 0,
) -> int:
    """Log an alert for each watched anomaly id not yet alerted on, and return the review number.

    Reads only the table and the alert log. Each review's alerts are written atomically, so an
    interrupted or repeated review never loses or duplicates an alert. To skip the table scan, pass
    the watched anomalies as `candidates`, excluding those alerted on in the first `known_reviews`
    reviews. The log is then read only if it contains later reviews.
    """
    review_count = storage.find_next_sequence_number(
        spark, partial(_review_folder, alerts_path)
    )
    if candidates is None:
        candidates = read_watched_anomalies(spark, table, symbols)
    new_alerts = candidates.dropDuplicates([id_column])
    if review_count > known_reviews:
        new_alerts = new_alerts.join(
            read_alerts(spark, alerts_path), id_column, "left_anti"
        )
    storage.write_directory_atomically(
        spark, _review_folder(alerts_path, review_count), new_alerts.write.parquet
    )
    return review_count + 1


def review_and_rank(
    spark: SparkSession,
    table: str,
    alerts_path: str,
    symbols: Sequence[str] = defaults.SYMBOLS,
    id_column: str = "line_id",
) -> DataFrame:
    """Run `review` and return all watched anomalies, ranked and with an `alerted_in` column.

    The table is scanned once, as new alerts are derived from the already materialized ranking.
    An anomaly with a null id matches no alert, so its `alerted_in` stays null.
    """
    anomalies = read_watched_anomalies(spark, table, symbols)
    join_key = identifier(id_column)
    review_count = storage.find_next_sequence_number(
        spark, partial(_review_folder, alerts_path)
    )
    if review_count:
        alerts = read_alerts(spark, alerts_path).selectExpr(
            join_key, "alerted_in AS _earlier"
        )
    else:
        alerts = anomalies.limit(0).selectExpr(join_key, "int(NULL) AS _earlier")
    joined = anomalies.join(alerts, id_column, "left")
    ranking = rank_anomalies(joined, id_column).toDF("_rank", *joined.columns)
    candidates = ranking.filter("_earlier IS NULL").select(
        *map(identifier, anomalies.columns)
    )
    review_number = review(
        spark,
        table,
        alerts_path,
        symbols,
        id_column,
        candidates,
        known_reviews=review_count,
    )
    return ranking.selectExpr(
        "_rank AS anomaly_rank",
        "* EXCEPT (_rank, _earlier)",
        f"IF({join_key} IS NULL, NULL, coalesce(_earlier, {review_number})) AS alerted_in",
    )
