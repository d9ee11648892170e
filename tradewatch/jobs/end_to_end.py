"""End-to-end job: normalise, ingest, clean, train and score, load, and rank."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tradewatch.jobs import cleaning, loading, modelling
from tradewatch.jobs.ingestion import LINES_PER_LARGE_FILE
from tradewatch.operators.ranking import rank_anomalies
from tradewatch.operators.training import DEFAULT_SETTINGS, TrainingSettings
from tradewatch.operators.validation import DEFAULT_RULES, ValidationRules
from tradewatch.sources.topics import FolderTopic
from tradewatch.streaming import ingest, run

TRACE_COLUMN = "frame_id"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """Data lake layout under one root. Rerunning with the same root resumes the pipeline."""

    root: str

    @property
    def topic(self) -> FolderTopic:
        return FolderTopic(f"{self.root}/topic")

    def path(self, name: str) -> str:
        """Return the path of the `raw`, `clean`, `models`, `warehouse` or `progress` directory."""
        return f"{self.root}/{name}"


@dataclass(frozen=True)
class IngestionReport:
    """Cumulative row counts for each stage, including previous runs."""

    messages: int
    failed_frames: int
    raw_lines: int
    clean_rows: int


def ingest_feed(
    frames: DataFrame,
    lake: Lake,
    rules: ValidationRules = DEFAULT_RULES,
    trace: bool = False,
    clean_format: str = "json",
) -> IngestionReport:
    """Publish and ingest new frames, then rebuild the clean zone from the raw zone."""
    spark = frames.sparkSession
    topic = lake.topic
    checkpoint_path = lake.path("progress")
    raw_path = lake.path("raw")
    id_column = TRACE_COLUMN if trace else None
    run(
        ingest.normalize_feed(
            frames, topic, f"{checkpoint_path}/publish", rules.symbols, trace
        )
    )
    run(
        ingest.ingest_to_raw_zone(
            topic.stream(spark),
            raw_path,
            f"{checkpoint_path}/land",
            LINES_PER_LARGE_FILE,
        )
    )
    cleaning_report = cleaning.rebuild_clean_zone(
        spark, raw_path, lake.path("clean"), rules, id_column, clean_format
    )
    topic_counts = topic.receipt(spark)
    report = IngestionReport(
        topic_counts.messages,
        topic_counts.dead_letters,
        cleaning_report.raw_lines,
        cleaning_report.clean_rows,
    )
    log.info("Ingested the feed into %s: %s", lake.root, report)
    return report


def run_all(
    frames: DataFrame,
    lake: Lake,
    table: str,
    rules: ValidationRules = DEFAULT_RULES,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    clean_format: str = "parquet",
) -> DataFrame:
    """Run the full pipeline on a stream of frames and return the ranked anomalies in `table`."""
    spark = frames.sparkSession
    ingest_feed(frames, lake, rules, trace=True, clean_format=clean_format)
    training_report = modelling.train(
        spark,
        lake.path("clean"),
        lake.path("models"),
        settings,
        TRACE_COLUMN,
        clean_format,
    )
    loading.load_folder(
        spark, training_report.scored_path, table, lake.path("warehouse")
    )
    return rank_anomalies(spark.table(table), TRACE_COLUMN)
