"""Command-line interface with subcommands for each stage, the full pipeline and named queries."""

import argparse
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tradewatch import defaults, plans
from tradewatch.jobs import (
    cleaning,
    end_to_end,
    ingestion,
    loading,
    ml_pipeline,
    modelling,
    review,
)
from tradewatch.model import Model
from tradewatch.operators import offsets, ranking, raw_files
from tradewatch.operators.features import training_rows
from tradewatch.operators.training import TrainingSettings
from tradewatch.operators.validation import ValidationRules
from tradewatch.sources import limits, models, stage, storage, tables, zones
from tradewatch.sources.feed import stream_frames
from tradewatch.sources.topics import open_topic
from tradewatch.streaming import ingest, live_scoring, run
from tradewatch.workspace import reclaiming

Arguments = argparse.Namespace

_ARGUMENTS = {
    "frames": {"help": "file or folder of ticker frames"},
    "topic": {"type": open_topic, "help": "kafka://host:port/name, or a folder"},
    "progress": {"help": "folder in which the job saves how far it got"},
    "raw": {"help": "folder of the raw zone"},
    "clean": {"help": "folder of the clean zone"},
    "compacted": {"help": "folder of the compacted zone"},
    "models": {"help": "folder that gets model/ and scored_data/"},
    "saved_models": {"help": "table of saved models, such as <models>/model"},
    "scored": {"help": "folder of the scored trades"},
    "location": {"help": "folder of files, subfolders included"},
    "table": {"help": "name of the table"},
    "loaded": {"help": "name of a table of scored trades, or parquet.`<folder>`"},
    "alerts": {"help": "folder of the alert log"},
    "commits": {"help": "table of offset commits, such as <progress>/commits"},
    "root": {"help": "folder below which every stage keeps its data"},
    "name": {
        "choices": plans.named_queries(),
        "metavar": "name",
        "help": "see `queries`",
    },
    "data_dir": {"help": "folder of the input tables"},
    "--symbols": {
        "nargs": "+",
        "default": defaults.SYMBOLS,
        "help": "the accepted markets",
    },
    "--every": {"help": "keep running at this pace, such as '10 seconds'"},
    "--files-per-batch": {
        "type": int,
        "help": "most files per micro-batch, instead of 4 GiB",
    },
    "--records-per-batch": {
        "type": int,
        "help": "most records per batch of Kafka or catch-up",
    },
    "--group": {
        "default": defaults.CONSUMER_GROUP,
        "help": "the reader group that commits",
    },
    "--id-column": {
        "help": "column that names a trade; `review` takes line_id by default"
    },
    "--frame-format": {"choices": ("parquet", "text"), "default": "parquet"},
    "--clean-format": {"choices": ("json", "parquet"), "default": "json"},
    "--lines-per-file": {"type": int, "default": defaults.BATCH_SIZE},
    "--from-latest": {
        "action": "store_true",
        "help": "on the first start, skip older records",
    },
    "--infer-schema": {
        "action": "store_true",
        "help": "report the fields that the files hold",
    },
    "--clusters": {"type": int, "default": defaults.CLUSTERS},
    "--scaled": {"action": "store_true", "help": "standardise the numeric features"},
    "--quantile": {"type": float, "default": defaults.ANOMALY_QUANTILE},
    "--quantile-error": {
        "type": float,
        "default": defaults.QUANTILE_ERROR,
        "help": "0 is exact",
    },
    "--mllib": {
        "action": "store_true",
        "help": "fit and also save a Spark ML PipelineModel",
    },
    "--seed": {"type": int, "default": defaults.SEED},
    "--starts": {
        "type": int,
        "default": defaults.NUM_STARTS,
        "help": "fits to compare",
    },
    "--settled-gain": {
        "type": float,
        "default": defaults.CONVERGENCE_GAIN,
        "help": "when a fit stops",
    },
    "--retrain-on": {
        "metavar": "CLEAN",
        "help": "clean zone to retrain on in the background",
    },
    "--retrain-pause": {
        "type": float,
        "default": 3600,
        "help": "seconds between retrainings",
    },
    "--warehouse": {
        "help": "folder for the table's files; the shared folder by default"
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
}
_MODEL_SETTING_NAMES = (
    "clusters",
    "scaled",
    "quantile",
    "quantile_error",
    "seed",
    "starts",
    "settled_gain",
)
_FIT_ARGS = tuple(f"--{name.replace('_', '-')}" for name in _MODEL_SETTING_NAMES)
_FEED_ARGS = ("--symbols", "--frame-format", "--files-per-batch")
_TRIGGER_ARGS = ("--every", "--files-per-batch", "--records-per-batch")
_LANDING_ARGS = ("raw", "progress", "--lines-per-file", "--group")
_BATCH_LIMIT_SETTINGS = {
    "files_per_batch": limits.FILES_PER_BATCH_KEY,
    "records_per_batch": limits.RECORDS_PER_BATCH_KEY,
}
_RETRAIN_ARGS = ("--retrain-on", "--retrain-pause", "--clean-format")
_OUTPUT_ARGS = ("--output", "--rows")


def _build_settings(args: Arguments) -> TrainingSettings:
    return TrainingSettings(
        **{name: getattr(args, name) for name in _MODEL_SETTING_NAMES}
    )


def _normalize(spark: SparkSession, args: Arguments) -> None:
    """Publish the trades of the ticker feed to a topic."""
    frames_df = stream_frames(spark, args.frames, args.frame_format)
    run(
        ingest.normalize_feed(frames_df, args.topic, args.progress, args.symbols),
        every=args.every,
    )


def _land(spark: SparkSession, args: Arguments) -> None:
    """Append a topic's messages to the raw zone, and commit to <progress>/commits."""
    options = (args.lines_per_file, args.from_latest, args.every, args.group)
    ingestion.land_topic(spark, args.topic, args.raw, args.progress, *options)


def _catch_up(spark: SparkSession, args: Arguments) -> None:
    """Ingest from a consumer group's committed offsets, in bounded batches, until its lag is zero."""
    commits_df = tables.read_with_schema(spark, args.commits, "offset_commits")
    options = (args.records_per_batch, args.group, args.lines_per_file)
    ingestion.catch_up(args.topic, commits_df, args.raw, args.progress, *options)


def _lag(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the lag of each consumer group on each partition."""
    commits_df = tables.read_with_schema(spark, args.commits, "offset_commits")
    return offsets.compute_consumer_lag(args.topic.read(spark), commits_df).orderBy(
        "group_name", "partition_id"
    )


def _clean(spark: SparkSession, args: Arguments) -> cleaning.CleaningReport:
    """Overwrite the clean zone with the valid trades from the raw zone."""
    options = {"file_format": args.clean_format, "infer_schema": args.infer_schema}
    return cleaning.rebuild_clean_zone(
        spark, args.raw, args.clean, ValidationRules(args.symbols), **options
    )


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the corrupt, rejected and clean lines of every raw file."""
    return raw_files.audit_files(
        zones.read_raw_files(spark, args.raw), ValidationRules(args.symbols)
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Copy the raw zone's lines into a few large files per day."""
    storage.validate_no_path_overlap(spark, args.compacted, args.raw)
    cleaning.compact(zones.read_raw_files(spark, args.raw), args.compacted)


def _train(spark: SparkSession, args: Arguments) -> modelling.TrainingReport:
    """Fit a model to the clean zone, and save it with the scored trades."""
    settings = _build_settings(args)
    file_format = args.clean_format
    if not args.mllib:
        return modelling.train(
            spark, args.clean, args.models, settings, file_format=file_format
        )
    storage.validate_no_path_overlap(spark, args.models, args.clean)
    trades_df = zones.read_clean_zone(spark, args.clean, file_format=file_format)
    return ml_pipeline.train(trades_df, args.models, settings)


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score the clean zone with the latest saved model, without refitting."""
    storage.validate_no_path_overlap(spark, args.scored, args.clean, args.saved_models)
    trades_df = training_rows(
        zones.read_clean_zone(spark, args.clean, file_format=args.clean_format)
    )
    modelling.write_scored(
        trades_df, models.load_active(spark, args.saved_models), args.scored
    )


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Score a topic with the latest saved model, raise alerts, and optionally retrain."""

    def retrain() -> Model:
        trades_df = zones.read_clean_zone(
            spark, args.retrain_on, file_format=args.clean_format
        )
        return modelling.retrain(trades_df, args.saved_models)

    records_df = args.topic.stream(spark)
    rules = ValidationRules(args.symbols)
    writer = live_scoring.score_with_latest_model(
        records_df, args.saved_models, args.scored, rules
    )
    retraining = live_scoring.in_background(spark, retrain, args.retrain_pause)
    with retraining if args.retrain_on else nullcontext():
        run(writer, every=args.every)


def _load(spark: SparkSession, args: Arguments) -> loading.LoadReport:
    """Overwrite a table from a directory of Parquet files, skipping bad files and rows."""
    return loading.load_folder(spark, args.location, args.table, args.warehouse)


def _rank(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank the anomalies in a loaded table from most to least anomalous."""
    return ranking.rank_anomalies(
        review.read_watched_anomalies(spark, args.loaded, args.symbols), args.id_column
    )


def _review(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank the anomalies in a loaded table, and log an alert for each new one."""
    id_column = args.id_column or "line_id"
    return review.review_and_rank(
        spark, args.loaded, args.alerts, args.symbols, id_column
    )


def _list(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the files under a directory."""
    return stage.select_file_metadata(stage.list_folder(spark, args.location)).orderBy(
        "file_path"
    )


def _describe(spark: SparkSession, args: Arguments) -> DataFrame:
    """Describe the columns of the Parquet files under a directory."""
    footers = stage.read_footers(stage.list_data_files(spark, args.location))
    return stage.describe_columns(footers).orderBy("first_position", "column_name")


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run every stage on the ticker feed, and rank the anomalies."""
    frames_df = stream_frames(spark, args.frames, args.frame_format)
    lake = end_to_end.Lake(args.root)
    return end_to_end.run_all(
        frames_df,
        lake,
        args.table,
        ValidationRules(args.symbols),
        _build_settings(args),
    )


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a directory of input tables."""
    return plans.named_queries()[args.name](spark, args.data_dir)


_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {
    "normalize": (_normalize, ("frames", "topic", "progress", *_FEED_ARGS, "--every")),
    "land": (_land, ("topic", *_LANDING_ARGS, "--from-latest", *_TRIGGER_ARGS)),
    "catch-up": (
        _catch_up,
        ("topic", "commits", *_LANDING_ARGS, "--records-per-batch"),
    ),
    "lag": (_lag, ("topic", "commits", *_OUTPUT_ARGS)),
    "clean": (
        _clean,
        ("raw", "clean", "--symbols", "--clean-format", "--infer-schema"),
    ),
    "audit": (_audit, ("raw", "--symbols", *_OUTPUT_ARGS)),
    "compact": (_compact, ("raw", "compacted")),
    "train": (_train, ("clean", "models", "--clean-format", "--mllib", *_FIT_ARGS)),
    "score": (_score, ("clean", "saved_models", "scored", "--clean-format")),
    "watch": (
        _watch,
        (
            "topic",
            "saved_models",
            "scored",
            "--symbols",
            *_TRIGGER_ARGS,
            *_RETRAIN_ARGS,
        ),
    ),
    "load": (_load, ("location", "table", "--warehouse")),
    "rank": (_rank, ("loaded", "--symbols", "--id-column", *_OUTPUT_ARGS)),
    "review": (
        _review,
        ("loaded", "alerts", "--symbols", "--id-column", *_OUTPUT_ARGS),
    ),
    "list": (_list, ("location", *_OUTPUT_ARGS)),
    "describe": (_describe, ("location", *_OUTPUT_ARGS)),
    "run": (_run, ("frames", "root", "table", *_FEED_ARGS, *_FIT_ARGS, *_OUTPUT_ARGS)),
    "query": (_query, ("name", "data_dir", *_OUTPUT_ARGS)),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tradewatch", description="Find unusual trades."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _execute(spark: SparkSession, args: Arguments) -> None:
    for option, config_key in _BATCH_LIMIT_SETTINGS.items():
        if limit := getattr(args, option, None):
            spark.conf.set(config_key, limit)
    result = args.handler(spark, args)
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    elif result is not None:
        print(result)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from `spark-submit` or from Spark's defaults."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, query in plans.named_queries().items():
            print(f"{name:28} {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tradewatch").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tradewatch {args.command}").getOrCreate()
    try:
        with reclaiming(spark):
            _execute(spark, args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"tradewatch {args.command}: {error}\n")
