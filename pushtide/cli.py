"""The command line: run a batch job, a stream or a named query.

Each command's options are derived from the signature of its target function or class.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pushtide.functions.clock import TICK_SECONDS
from pushtide.jobs import history, ingest, registry, reports, scoring, summaries
from pushtide.models import language, stars
from pushtide.plans.catalog import QUERIES
from pushtide.session import build_session
from pushtide.sinks.tables import publish
from pushtide.sources.tables import FEED, FORMATS, LANGUAGES, PAGES, POSTS, SIGHTINGS
from pushtide.streaming.boards import BoardStream, RunReportStream
from pushtide.streaming.chart import PushChartStream
from pushtide.streaming.collector import CollectorStream, PollGapStream
from pushtide.streaming.dashboard import DashboardStream, PageDashboardStream
from pushtide.streaming.feed import FeedIngestStream, NaiveTotalsStream
from pushtide.streaming.horizon import ThrottleStream
from pushtide.streaming.installations import PerPollerDashboardStream
from pushtide.streaming.live import LiveDashboardStream, MinuteAnalysesStream
from pushtide.streaming.milestones import MilestoneStream
from pushtide.streaming.totals import TopWordsStream, TotalsStream
from pushtide.streaming.warm_start import WarmStartStream
from pushtide.streaming.windows import (
    ActivityStream,
    PushSessionStream,
    PushWindowStream,
)

BATCH_JOBS = {
    "collect": ingest.collect_pages,
    "page-items": ingest.load_page_items,
    "feed-records": ingest.load_feed_records,
    "feed-quarantine": ingest.quarantine_feed,
    "export": ingest.export_sightings,
    "route": ingest.route_sightings,
    "merge-captures": ingest.merge_captures,
    "dashboard": reports.pages_to_dashboard,
    "document": reports.publish_document,
    "report": reports.write_report,
    "run-log": reports.log_batches,
    "backfill": history.backfill_dashboard,
    "activity": history.roll_up_activity,
    "versions": history.record_versions,
    "charts": history.chart_boards,
    "registry": registry.update_registry,
    "vocabulary": summaries.merge_vocabulary,
    "sketch-names": summaries.sketch_names,
    "new-repos": summaries.find_new_repos,
    "train-language": language.train_and_check,
    "label-language": scoring.label_languages,
    "train-stars": stars.train_and_check,
    "score-stars": scoring.score_stars,
}

STREAMS = {
    "collect": CollectorStream,
    "dashboard": DashboardStream,
    "page-dashboard": PageDashboardStream,
    "live": LiveDashboardStream,
    "minutes": MinuteAnalysesStream,
    "warm-start": WarmStartStream,
    "installations": PerPollerDashboardStream,
    "chart": PushChartStream,
    "boards": BoardStream,
    "run-reports": RunReportStream,
    "ingest": FeedIngestStream,
    "trusting-totals": NaiveTotalsStream,
    "totals": TotalsStream,
    "top-words": TopWordsStream,
    "push-windows": PushWindowStream,
    "activity": ActivityStream,
    "sessions": PushSessionStream,
    "horizon": ThrottleStream,
    "milestones": MilestoneStream,
    "poll-gaps": PollGapStream,
}

# Parameters that take an input table, followed by those that take a plain value.
_INPUT_TABLES = {
    "sightings": SIGHTINGS,
    "pages": PAGES,
    "lines": FEED,
    "posts": POSTS,
    "language_list": LANGUAGES,
}
_VALUE_OPTIONS = {
    "output": {"required": True, "help": "the folder to write to"},
    "model": {"required": True, "help": "the folder of a saved model"},
    "languages": {
        "nargs": "+",
        "help": "the tracked languages (default: Python Java Go)",
    },
    "day": {"type": date.fromisoformat, "help": "only this UTC day, as YYYY-MM-DD"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the moment, in UTC unless it has a zone",
    },
    "horizon": {"type": int, "help": "seconds until a repository may pass again"},
    "max_delay": {
        "type": int,
        "help": "bound the state: set aside rows more seconds late",
    },
    "history": {"required": True, "help": "path of the repo_sightings to start from"},
    "board_id": {"type": int, "help": "the board to post to"},
    "echo": {"type": int, "help": "print up to this many feed lines of each batch"},
}


def _resolve_arguments(
    target: Callable, args: argparse.Namespace, spark: SparkSession
) -> dict:
    arg_values = {
        param: getattr(args, param, None)
        for param in inspect.signature(target).parameters
    }
    return {
        name: (
            _INPUT_TABLES[name].read(spark, value, args.format)
            if name in _INPUT_TABLES
            else value
        )
        for name, value in arg_values.items()
        if value is not None
    }


def _run_batch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return args.target(**_resolve_arguments(args.target, args, spark))


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = args.target(spark, **_resolve_arguments(args.target, args, spark))
    input_stream = job.source.stream(
        spark, args.input, args.format, args.files_per_batch
    )
    job.start(
        input_stream, args.checkpoint, None if args.once else args.every
    ).awaitTermination()
    return job.result()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result = args.target(spark, **_resolve_arguments(args.target, args, spark))
    return publish(result, args.output) if args.output else result


def _add_commands(
    parser: argparse.ArgumentParser,
    targets: Mapping[str, Callable],
    handler: Callable,
    show: int,
) -> list[argparse.ArgumentParser]:
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, target in targets.items():
        docstring = inspect.getdoc(target)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(run=handler, target=target)
        for parameter in inspect.signature(target).parameters:
            flag = "--" + parameter.replace("_", "-")
            if parameter in _INPUT_TABLES:
                command.add_argument(
                    flag, required=True, help=f"path of {_INPUT_TABLES[parameter].name}"
                )
            elif parameter in _VALUE_OPTIONS:
                command.add_argument(flag, **_VALUE_OPTIONS[parameter])
        command.add_argument(
            "--show", type=int, default=show, help="print this many result rows"
        )
    return list(subparsers.choices.values())


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="pushtide", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="KIND")
    format_kwargs = {
        "choices": FORMATS,
        "default": "parquet",
        "help": "format of the input",
    }

    batch_parser = subparsers.add_parser("batch", help="run a batch job")
    for command in _add_commands(batch_parser, BATCH_JOBS, _run_batch, show=0):
        command.add_argument("--format", **format_kwargs)

    stream_parser = subparsers.add_parser("stream", help="start or resume a stream")
    for command in _add_commands(stream_parser, STREAMS, _run_stream, show=0):
        command.add_argument(
            "--input", required=True, help="the folder or pattern to follow"
        )
        command.add_argument("--format", **format_kwargs)
        command.add_argument(
            "--checkpoint", required=True, help="the folder to resume from"
        )
        command.add_argument(
            "--every", type=int, default=TICK_SECONDS, help="seconds between batches"
        )
        command.add_argument(
            "--once", action="store_true", help="stop when the input is used up"
        )
        command.add_argument(
            "--files-per-batch", type=int, help="spread a backlog over batches"
        )

    query_parser = subparsers.add_parser(
        "query", help="run a named query over a folder of tables"
    )
    for command in _add_commands(query_parser, QUERIES, _run_query, show=20):
        command.add_argument(
            "--data-dir", required=True, help="the folder that holds the tables"
        )
        command.add_argument("--output", help="also publish the result as this table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    languages = getattr(args, "languages", None) or ()
    if len(set(languages)) < len(languages):
        parser.error("--languages names a language twice")
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if args.show:
        result.show(args.show, truncate=False)
