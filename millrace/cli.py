"""Run the library's jobs. Each job's options are the arguments of the function behind it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from inspect import Parameter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.maintenance import external_table, intake, publishing
from millrace.models.meter_features import build_meter_features
from millrace.plans.inputs import FEEDS
from millrace.plans.listing import PLANS
from millrace.session import build_session
from millrace.sources import catalog
from millrace.sources.topics import (
    START_POSITIONS,
    FolderTopic,
    Topic,
    get_configured_topic,
)
from millrace.sources.versioned import VersionedTable, list_unused_folders
from millrace.streaming import (
    activity,
    cleaning,
    consumers,
    current_weather,
    enrichment,
    live_join,
    monitor,
    recording,
    replay,
    scoring,
    trending,
    usage_windows,
    viewer_metrics,
)
from millrace.streaming.landing import run_landing
from millrace.streaming.runtime import await_termination


class Job(NamedTuple):
    """A job function and the feed used to resolve its ``topic`` and ``feed`` arguments."""

    function: Callable
    feed: str | None = None


Commands = Mapping[str, Mapping[str, Job]]

COMMANDS = {
    "run": {name: Job(plan) for name, plan in PLANS.items()},
    "land": {feed: Job(run_landing, feed) for feed in FEEDS},
    "record": {feed: Job(recording.start_recording, feed) for feed in FEEDS},
    "archive": {feed: Job(replay.start_archiving, feed) for feed in FEEDS},
    "replay": {"archive": Job(replay.replay_archive)},
    "view": {
        "weather": Job(consumers.show_live_weather, "weather"),
        "weather-and-metrics": Job(consumers.show_live_views),
    },
    "stream": {
        "metrics": Job(viewer_metrics.start_metrics, "watch"),
        "console-metrics": Job(viewer_metrics.start_console_metrics, "watch"),
        "lifetime-metrics": Job(viewer_metrics.start_lifetime_metrics, "watch"),
        "trending": Job(trending.start_trending, "watch"),
        "sessions": Job(activity.start_sessions, "watch"),
        "validation": Job(cleaning.start_validation, "energy"),
        "deduplication": Job(cleaning.run_deduplication, "energy"),
        "usage-windows": Job(usage_windows.start_usage_windows, "energy"),
        "outages": Job(activity.start_outage_watch, "energy"),
        "alerts": Job(scoring.start_alerts, "energy"),
        "current-weather": Job(current_weather.start_current_weather, "weather"),
        "scoring": Job(scoring.start_usage_scoring, "weather"),
        "join": Job(live_join.start_live_join),
        "enrichment": Job(enrichment.start_enrichment),
        "model-monitor": Job(monitor.start_model_monitor),
    },
    "show": {
        "metrics": Job(viewer_metrics.read_metrics),
        "lifetime-metrics": Job(viewer_metrics.read_lifetime_metrics),
        "trending": Job(trending.read_trending),
        "sessions": Job(activity.read_sessions),
        "accepted": Job(cleaning.read_accepted),
        "quarantine": Job(cleaning.read_quarantine),
        "deduplication": Job(cleaning.distinct_readings_table),
        "usage-windows": Job(usage_windows.windows_table),
        "outages": Job(activity.read_outages),
        "alerts": Job(scoring.alerts_table),
        "current-weather": Job(current_weather.read_current_weather),
        "scoring": Job(scoring.read_predictions),
        "join": Job(live_join.read_pairs),
        "enrichment": Job(enrichment.enriched_table),
        "model-monitor": Job(monitor.monitor_table),
        "runs": Job(recording.read_runs),
    },
    "consume": {
        "watch": Job(consumers.run_watch_consumer, "watch"),
        "energy": Job(consumers.run_energy_consumer),
    },
    "train": {
        "from-tables": Job(scoring.train_usage_line),
        "from-topics": Job(consumers.fit_from_topics),
    },
    "features": {
        "from-folder": Job(build_meter_features),
        "from-topic": Job(consumers.features_from_topic, "energy"),
    },
    "table": {
        **{f"create-{feed}": Job(external_table.create_table, feed) for feed in FEEDS},
        "refresh": Job(catalog.refreshed_table),
        "drop": Job(catalog.drop_external_table),
        "unused-folders": Job(list_unused_folders),
    },
    "scan": {feed: Job(intake.scan_folder, feed) for feed in FEEDS},
    "compact": {feed: Job(intake.take_over_folder, feed) for feed in FEEDS},
    "damaged": {feed: Job(intake.read_damaged_lines, feed) for feed in FEEDS},
    "publish": {
        "watch": Job(publishing.publish_views, "watch"),
        "energy": Job(publishing.publish_readings, "energy"),
        "weather": Job(publishing.publish_polls, "weather"),
    },
}

_COMMAND_HELP = {
    "run": "run a plan on a data folder",
    "land": "land a topic as JSON lines with a table over them",
    "record": "keep a topic's raw messages, noting the run that consumed each",
    "archive": "keep a topic's raw messages by day of arrival",
    "replay": "send an archive to a folder that jobs take as their topic",
    "view": "print a running stream's newest rows again and again",
    "stream": "keep a live result up to date",
    "show": "print or export what a stream has stored so far",
    "consume": "run a whole consumer and report on what it landed",
    "train": "fit the line of usage on temperature",
    "features": "build a training set of meter readings",
    "table": "create, refresh or drop an external table over a landing folder",
    "scan": "read a landing folder, setting damaged lines aside",
    "compact": "rewrite a landing folder as few large files per day",
    "damaged": "print or export the lines that a scan or compaction set aside",
    "publish": "send a landed table to its topic again",
}
_TYPE_HELP = {
    Topic: "Parquet file or folder of messages (default: the configured broker)",
    DataFrame: "name of a catalog table, or path of a Parquet one",
}
_OPTION_HELP = {
    "data_dir": "folder of the NAME.parquet tables",
    "work_dir": "folder to write to and to resume from (default: a new one)",
    "source": "landing folder of JSON lines, which is only read",
    "target": "folder of the typed table and its quarantine",
    "progress": "folder for the saved progress",
    "every": 'keep running at this interval, such as "30 seconds" (default: stop when caught up)',
}
_TYPE_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
}


def main(argv: Sequence[str] | None = None, commands: Commands = COMMANDS) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser(commands).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    args.spark, args.feed = build_session(), args.job.feed
    kwargs = {
        parameter.name: _resolve_argument(args, parameter)
        for parameter in _get_job_parameters(args.job)
    }
    _handle_result(args, args.job.function(**kwargs))


def _resolve_argument(args: argparse.Namespace, parameter: Parameter) -> object:
    value = getattr(args, parameter.name)
    if parameter.annotation == Topic:
        return _resolve_topic(args, args.feed or parameter.name, value)
    if parameter.annotation is DataFrame:
        return (
            args.spark.read.parquet(value) if "/" in value else args.spark.table(value)
        )
    return value


def _resolve_topic(args: argparse.Namespace, feed: str, path: str | None) -> Topic:
    topic = FolderTopic(path) if path else get_configured_topic(args.spark, feed)
    if topic is None:
        raise SystemExit(
            f"no source for the {feed} feed: give one or configure a broker"
        )
    overrides = {"start": args.start, "batch_size": args.batch_size}
    return replace(
        topic, **{name: value for name, value in overrides.items() if value is not None}
    )


def _handle_result(args: argparse.Namespace, result: object) -> None:
    match result:
        case StreamingQuery():
            await_termination(result)
        case VersionedTable():
            _handle_result(args, result.read())
        case DataFrame() if args.output:
            result.write.parquet(args.output)
        case DataFrame():
            result.show(args.rows, truncate=args.width)
        case _ if result is not None:
            print(result)


def _get_job_parameters(job: Job) -> list[Parameter]:
    return list(inspect.signature(job.function).parameters.values())


def _build_parser(commands: Commands) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    command_parsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, jobs in commands.items():
        command_parser = command_parsers.add_parser(
            command, help=_COMMAND_HELP[command]
        )
        job_parsers = command_parser.add_subparsers(required=True, metavar="JOB")
        for name, job in jobs.items():
            docstring = inspect.getdoc(job.function)
            summary = docstring.splitlines()[0].replace("%", "%%")
            _add_options(
                job_parsers.add_parser(name, help=summary, description=docstring), job
            )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    options = [
        param
        for param in _get_job_parameters(job)
        if param.name not in ("spark", "feed")
    ]
    for option in options:
        default = None if option.annotation == Topic else option.default
        required = default is Parameter.empty
        help_text = _TYPE_HELP.get(option.annotation) or _OPTION_HELP.get(option.name)
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            type=_TYPE_PARSERS.get(option.annotation, str),
            required=required,
            default=default,
            help=help_text if help_text or required else "(default: %(default)s)",
        )
    if any(option.annotation == Topic for option in options):
        parser.add_argument(
            "--start", choices=START_POSITIONS, help="where a new consumer begins"
        )
        parser.add_argument(
            "--batch-size", type=int, help="most messages, or files, in one batch"
        )
    if inspect.signature(job.function).return_annotation in (DataFrame, VersionedTable):
        parser.add_argument(
            "--output", help="new folder for the result (default: print it)"
        )
        parser.add_argument(
            "--rows", type=int, default=20, help="rows to print (default: 20)"
        )
        parser.add_argument(
            "--width", type=int, default=0, help="cut values (default: never)"
        )
