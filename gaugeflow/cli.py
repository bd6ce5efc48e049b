"""Command-line interface: ``python -m gaugeflow <job> ...``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import plans
from gaugeflow.jobs.archive import merge_history, restore_history
from gaugeflow.jobs.compact import compact_history
from gaugeflow.jobs.end_to_end import run_pipeline
from gaugeflow.jobs.exports import diagnose_exports, load_exports
from gaugeflow.jobs.monitor import REFRESH_SECONDS, Monitor
from gaugeflow.jobs.publish import publish_exports
from gaugeflow.jobs.retrain import retrain
from gaugeflow.jobs.score import backfill_scores, score_topic
from gaugeflow.jobs.train import read_export, train_model
from gaugeflow.model.store import load_model, promote
from gaugeflow.model.training import ForestSettings
from gaugeflow.operators.history import RECENT_FILES
from gaugeflow.schema import TABLE_FIELDS
from gaugeflow.session import build_session
from gaugeflow.sources.tables import stream_parquet
from gaugeflow.sources.topics import DEFAULT_TOPIC, open_topic
from gaugeflow.streaming import figures, hygiene

_LOCATIONS = {
    "readings": "labelled readings: CSV with a header, or Parquet if the path ends in .parquet",
    "exports": "a CSV export, a folder of them, or a .parquet table of files",
    "messages": "a Parquet table of topic records",
    "model": "a saved model, a folder with model tables, or a serving folder",
    "serving": "the serving folder, which names the model in service",
    "history": "the folder of batch_<id> folders",
    "archive": "the Parquet table of archived predictions",
    "checkpoint": "where the stream records its progress; keep one per output",
    "output": "where to write",
    "tables": "the folder that holds the Parquet tables",
}
_TOPIC_HELP = (
    "kafka://host:port/topic, or a folder that stands in for it (default: %(default)s)"
)

_PRINTED_ROWS = 20
_COMPACT_SECONDS = 60

_FEED_TABLES = {
    "kpis": figures.running_kpis,
    "class-windows": figures.class_windows,
    "distinct": lambda messages, _, *paths: hygiene.drop_resent(messages, *paths),
    "quarantine": lambda messages, _, *paths: hygiene.quarantine(messages, *paths),
    "alerts": lambda messages, model, *paths: hygiene.range_alerts(
        messages, model.scaling, *paths
    ),
}
_ARCHIVE_TABLES = {
    "confusion": figures.running_confusion,
    "latest": figures.latest_by_class,
    "accuracy": figures.sliding_accuracy,
    "bursts": figures.fault_bursts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("gaugeflow").setLevel(logging.INFO)
    report_df = args.run(build_session(f"gaugeflow {args.job}"), args)
    if report_df is not None:
        _output_report(report_df, args.save)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``gaugeflow.plans``, keyed by name."""
    modules = (
        importlib.import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
        if module.name not in ("inputs", "shared_sql")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _output_report(report_df: DataFrame, path: str | None) -> None:
    """Save the report to ``path`` if given and print a preview, with the row count if truncated."""
    if path:
        report_df.write.parquet(path)
        report_df = report_df.sparkSession.read.schema(report_df.schema).parquet(path)
    report_df.show(_PRINTED_ROWS, truncate=False)
    if (row_count := report_df.count()) > _PRINTED_ROWS:
        print(
            f"{row_count} rows in all; "
            + (f"see {path}" if path else "--save writes them all")
        )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, evaluate and save the classifier."""
    return train_model(
        spark, args.readings, args.model, _build_forest_settings(args), args.strict
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish readings from CSV exports to the topic and list the rejected files."""
    at_random = args.draws is not None
    return publish_exports(
        spark, args.exports, args.topic, at_random, args.draws, args.strict
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score messages from the topic and write predictions to batch folders and the console."""
    locations = (args.topic, args.model, args.history, args.checkpoint)
    score_topic(spark, *locations, args.starting, console=not args.quiet).run(
        args.catch_up
    )


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the monitoring dashboard tables from the latest prediction files."""
    by_batch = args.watch or args.batches is not None
    monitor = Monitor(
        spark, [args.history], args.output, args.batches or args.files, by_batch
    )
    for kpis_df in monitor.watch(lambda: args.watch, args.seconds):
        kpis_df.show(truncate=False)


def _run_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, publish, score and monitor once, without a broker."""
    return run_pipeline(
        spark, args.readings, args.exports, args.output, _build_forest_settings(args)
    )


def _promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check that a model loads, then promote it to serving."""
    load_model(spark, args.model)
    promote(spark, args.model, args.serving)


def _retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain with labelled messages and promote the new model if it beats the deployed one."""
    inputs = (read_export(spark, args.readings), spark.read.parquet(args.messages))
    return retrain(*inputs, args.serving, _build_forest_settings(args))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score stored messages into a table partitioned by arrival day."""
    return backfill_scores(spark.read.parquet(args.messages), args.model, args.output)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact completed history batches into a Parquet table partitioned by send day."""
    while True:
        compact_history(spark, args.history, args.output, args.checkpoint)
        if args.catch_up:
            return
        time.sleep(_COMPACT_SECONDS)


def _diagnose(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score recorded CSV exports and report each file's fault and the line where it starts."""
    return diagnose_exports(spark, args.exports, args.model, args.output)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV exports into one table with an inferred schema and list the skipped files."""
    return load_exports(spark, args.exports, args.output)


def _follow_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table from the topic's raw messages."""
    messages_df = open_topic(args.topic).subscribe(
        spark, args.checkpoint, args.starting
    )
    model = load_model(spark, args.model)
    _FEED_TABLES[args.table](messages_df, model, args.output, args.checkpoint).run(
        args.catch_up
    )


def _follow_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table from files appended to the archive."""
    archive_df = stream_parquet(spark, args.archive, TABLE_FIELDS["prediction_log"])
    _ARCHIVE_TABLES[args.table](archive_df, args.output, args.checkpoint).run(
        args.catch_up
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert completed history batches into the archive; the output may be the archive itself."""
    return merge_history(spark, args.archive, args.history, args.output)


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restore batch folders from the archive."""
    return restore_history(spark.read.parquet(args.archive), args.history)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the named queries on a folder of tables."""
    return get_named_queries()[args.name](spark, args.tables)


def _build_forest_settings(args: argparse.Namespace) -> ForestSettings:
    options = ("trees", "max_depth", "seed", "max_train_rows")
    return ForestSettings(**{option: getattr(args, option) for option in options})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gaugeflow", description="Find faults in oil wells."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")

    forest_opts, topic_opts, stream_opts, report_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    report_opts.add_argument(
        "--save", help="also write the whole report here, as Parquet"
    )
    forest_opts.add_argument("--trees", type=int, default=ForestSettings.trees)
    forest_opts.add_argument("--max-depth", type=int, default=ForestSettings.max_depth)
    forest_opts.add_argument("--seed", type=int, default=ForestSettings.seed)
    forest_opts.add_argument(
        "--max-train-rows",
        type=int,
        default=ForestSettings.max_train_rows,
        help="grow the trees on a seeded sample of at most this many rows (default: %(default)s)",
    )
    topic_opts.add_argument("--topic", default=DEFAULT_TOPIC, help=_TOPIC_HELP)
    stream_opts.add_argument(
        "--catch-up", action="store_true", help="stop when no input is left"
    )
    consumer_opts = argparse.ArgumentParser(
        add_help=False, parents=[topic_opts, stream_opts]
    )
    consumer_opts.add_argument(
        "--starting", choices=["latest", "earliest"], default="latest"
    )

    def add_job(
        name: str, handler: Callable, locations: str, *parents
    ) -> argparse.ArgumentParser:
        job = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        job.set_defaults(run=handler)
        for location in locations.split():
            job.add_argument(location, help=_LOCATIONS[location])
        return job

    job = add_job("train", _train, "readings model", forest_opts, report_opts)
    job.add_argument(
        "--strict", action="store_true", help="fail on a cell that is not a number"
    )
    job = add_job("publish", _publish, "exports", topic_opts, report_opts)
    job.add_argument(
        "--draws", type=int, help="send this many random readings, not each once"
    )
    job.add_argument(
        "--strict", action="store_true", help="send nothing if any file is refused"
    )
    job = add_job("score", _score, "model history checkpoint", consumer_opts)
    job.add_argument(
        "--quiet", action="store_true", help="do not print the micro-batches"
    )
    job = add_job("monitor", _monitor, "history output")
    job.add_argument(
        "--files", type=int, default=RECENT_FILES, help="how many files to read"
    )
    job.add_argument(
        "--batches", type=int, help="read this many finished batches instead"
    )
    job.add_argument(
        "--watch", action="store_true", help="keep refreshing, on finished batches"
    )
    job.add_argument(
        "--seconds", type=float, default=REFRESH_SECONDS, help="refresh interval"
    )
    add_job("run-all", _run_all, "readings exports output", forest_opts, report_opts)
    add_job("promote", _promote, "model serving")
    add_job("retrain", _retrain, "readings messages serving", forest_opts, report_opts)
    add_job("backfill", _backfill, "messages model output", report_opts)
    add_job("diagnose", _diagnose, "exports model output", report_opts)
    add_job("load", _load, "exports output", report_opts)
    add_job("compact", _compact, "history output checkpoint", stream_opts)
    job = add_job("follow-feed", _follow_feed, "model output checkpoint", consumer_opts)
    job.add_argument("--table", choices=_FEED_TABLES, required=True)
    job = add_job(
        "follow-archive", _follow_archive, "archive output checkpoint", stream_opts
    )
    job.add_argument("--table", choices=_ARCHIVE_TABLES, required=True)
    add_job("merge", _merge, "archive history output", report_opts)
    add_job("restore", _restore, "archive history", report_opts)
    job = add_job("query", _query, "tables", report_opts)
    job.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="name", help="%(choices)s"
    )
    return parser
