"""Run the feed jobs from a scheduler or a shell."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions.dates import DEFAULT_ZONE, DateRange, date_in_zone
from feedlake.models.base import SentimentModel
from feedlake.models.keywords import KeywordModel
from feedlake.models.pretrained import PretrainedModel
from feedlake.models.token_weights import TokenWeightModel
from feedlake.models.trained import TrainedModel, train_and_test
from feedlake.plans.compaction import MAX_CONCURRENT_SWAPS, compact
from feedlake.plans.migration import migrate_text_bronze, list_quarantine_layer
from feedlake.plans.publish import serving_rows
from feedlake.plans.refresh import Refresh
from feedlake.queries import audits, dashboards, feeds, loads, maintenance, models
from feedlake.reports import dashboards as panels
from feedlake.schemas import (
    FEED_REGISTRY,
    FEED_RESPONSES,
    SENTIMENT_LABELS,
    TONE_WEIGHTS,
)
from feedlake.session import build_session
from feedlake.sources.database import DatabaseTable
from feedlake.sources.layer import Lake, serving_layer
from feedlake.sources.object_store import ObjectStore
from feedlake.sources.polling import (
    Fetcher,
    HttpTransport,
    due_polls,
    fetch_outcomes,
    poll_feeds,
)
from feedlake.sources.tables import read_text_bronze
from feedlake.streaming.ingest import stream_refresh
from feedlake.streaming.runner import HALF_HOURLY, Runner, read_landing

QUERY_REGISTRY = {
    name: query
    for module in (audits, dashboards, feeds, loads, maintenance, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

MODEL_SPEC_HELP = "keywords, weights:PATH, trained:PATH, onnx:PATH or transformers:NAME"

MAX_DISPLAY_ROWS = 100

_OPTIONS = {
    "--lake": {"required": True, "help": "root folder or s3a:// URI of the layers"},
    "--landing": {
        "required": True,
        "help": "folder in which polls land their documents",
    },
    "--registry": {"required": True, "help": "Parquet or CSV table of source and url"},
    "--model": {"required": True, "help": MODEL_SPEC_HELP},
    "--user-agent": {
        "required": True,
        "help": "how to introduce this poller to publishers",
    },
    "--input": {"required": True, "help": "Parquet table to read"},
    "--save-to": {"required": True, "help": "new folder for the trained model"},
    "--data-dir": {"required": True, "help": "folder of exported tables"},
    "--output": {
        "help": "new folder for the whole result; otherwise its first rows are shown"
    },
    "--table": {
        "default": "news_data",
        "help": "serving table, if a database is configured",
    },
    "--zone": {
        "default": DEFAULT_ZONE,
        "help": "time zone of local dates (%(default)s)",
    },
    "--all-fields": {
        "action": "store_true",
        "help": "keep every field of an entry in bronze",
    },
    "--swaps": {
        "type": int,
        "default": MAX_CONCURRENT_SWAPS,
        "help": "partitions to swap at a time",
    },
    "--every": {
        "nargs": "?",
        "const": HALF_HOURLY,
        "help": "keep running, at this interval",
    },
    "--today": {
        "type": date.fromisoformat,
        "help": "day to report on instead of the current one",
    },
    "--start": {"type": date.fromisoformat, "help": "first date to include"},
    "--end": {"type": date.fromisoformat, "help": "last date to include"},
    "name": {
        "choices": sorted(QUERY_REGISTRY),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run its command in a Spark session."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedlake").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    args.run(build_session(master=args.master, settings=settings), args)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """The options, with the chosen command's function of ``(spark, args)`` in ``run``."""
    parser = argparse.ArgumentParser(prog="feedlake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    parser.add_argument(
        "--conf", action="append", default=[], help="Spark setting, as KEY=VALUE"
    )
    commands = parser.add_subparsers(required=True)

    def command(run: Callable, *options: str) -> None:
        subparser = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        subparser.set_defaults(run=run)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    loading = ("--lake", "--model", "--table", "--zone")
    refreshing = (*loading, "--landing", "--registry", "--all-fields")
    parser.set_defaults(all_fields=False)
    command(_run, *refreshing, "--user-agent")
    command(_poll, "--registry", "--landing", "--user-agent")
    command(_refresh, *refreshing)
    command(_stream, *refreshing, "--every")
    command(_dashboard, "--lake", "--zone", "--today", "--start", "--end")
    command(_compact, "--lake", "--start", "--end", "--swaps")
    command(_recover, *loading)
    command(_migrate, "--lake", "--input")
    command(_train, "--input", "--save-to")
    command(_query, "name", "--data-dir", "--output")
    return parser.parse_args(argv)


def load_model(spark: SparkSession, spec: str) -> SentimentModel:
    """The sentiment model that a ``--model`` value names."""
    cores = spark.sparkContext.defaultParallelism
    match spec.split(":", 1):
        case ["keywords"]:
            return KeywordModel()
        case ["weights", path]:
            return TokenWeightModel(
                spark.read.schema(TONE_WEIGHTS).parquet(_configure_storage(spark, path))
            )
        case ["trained", path]:
            return TrainedModel.load(_configure_storage(spark, path))
        case ["onnx", path]:
            return PretrainedModel.from_onnx(
                spark, _configure_storage(spark, path), tasks=cores
            )
        case ["transformers", name]:
            return PretrainedModel.from_transformers(name, tasks=cores)
    raise ValueError(f"Unknown model {spec!r}; expected {MODEL_SPEC_HELP}")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch every registered feed once and take its articles through to the serving table."""
    fetcher = Fetcher(HttpTransport(), args.user_agent)
    landing = _configure_storage(spark, args.landing)
    print(
        _build_refresh_job(spark, args).from_registry(
            _read_feed_registry(spark, args), fetcher, landing
        )
    )


def _poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch every registered feed once and land the documents."""
    polls = due_polls(_read_feed_registry(spark, args), datetime.now(UTC))
    fetcher = Fetcher(HttpTransport(), args.user_agent)
    landed = poll_feeds(polls, fetcher, _configure_storage(spark, args.landing))
    _show(fetch_outcomes(landed).groupBy("ok", "status").count())


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take all documents in a landing folder through to the serving table."""
    reader = spark.read.schema(FEED_RESPONSES).option("recursiveFileLookup", True)
    responses = reader.parquet(_configure_storage(spark, args.landing))
    print(
        _build_refresh_job(spark, args).from_documents(
            responses, _read_feed_registry(spark, args)
        )
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Like refresh, for only the documents that have landed since the last time."""
    responses = read_landing(
        spark, _configure_storage(spark, args.landing), FEED_RESPONSES
    )
    refresh = _build_refresh_job(spark, args)
    runner = Runner(f"{args.lake}/checkpoint", args.every)
    stream_refresh(
        responses, _read_feed_registry(spark, args), refresh, runner
    ).awaitTermination()


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the four dashboard panels, straight from gold."""
    gold = _open_lake(spark, args).gold.read()
    today = args.today or date_in_zone(zone=args.zone)
    recent = serving_rows(gold, args.zone, DateRange.since(panels.TREND_DAYS, today))
    chosen = serving_rows(gold, args.zone, DateRange(args.start, args.end))
    _show(panels.sentiment_distribution(recent, today))
    _show(panels.count_headlines_per_source(chosen))
    _show(panels.top_stories(recent, today=today))
    _show(panels.daily_trend(recent, today))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of bronze, silver and gold."""
    lake = _open_lake(spark, args)
    for layer in (lake.bronze, lake.silver, lake.gold):
        compact(layer, DateRange(args.start, args.end), swaps_at_once=args.swaps)


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair quarantined documents and take their articles through to the serving table."""
    print(_build_refresh_job(spark, args).from_quarantine())


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add all-text bronze history to the typed bronze layer."""
    bronze = _open_lake(spark, args).bronze
    unreadable = list_quarantine_layer(spark, f"{args.lake}/unreadable_lists")
    migrate_text_bronze(
        read_text_bronze(spark, _configure_storage(spark, args.input)),
        bronze,
        unreadable,
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a sentiment model on hand-labelled passages and report its held-out accuracy."""
    labelled = spark.read.schema(SENTIMENT_LABELS).parquet(
        _configure_storage(spark, args.input)
    )
    train_and_test(labelled, _configure_storage(spark, args.save_to))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report or a trial load on a folder of exported tables."""
    result = QUERY_REGISTRY[args.name](spark, _configure_storage(spark, args.data_dir))
    if args.output:
        result.write.parquet(_configure_storage(spark, args.output))
    else:
        _show(result)


def _build_refresh_job(spark: SparkSession, args: argparse.Namespace) -> Refresh:
    database = DatabaseTable.from_session(spark, args.table)
    serving = database or serving_layer(spark, f"{args.lake}/serving")
    model = load_model(spark, args.model)
    return Refresh(_open_lake(spark, args), serving, model, args.zone, args.all_fields)


def _open_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake.under(spark, _configure_storage(spark, args.lake))


def _read_feed_registry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    reader = spark.read.schema(FEED_REGISTRY)
    path = _configure_storage(spark, args.registry)
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False)
    return reader.parquet(path)


def _configure_storage(spark: SparkSession, uri: str) -> str:
    """Point the bucket of an ``s3a://`` location at the configured store, if there is one."""
    location = urlsplit(uri)
    store = ObjectStore.from_session(spark)
    if store and location.scheme == "s3a":
        store.open_bucket(spark, location.netloc)
    return uri


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=60)
