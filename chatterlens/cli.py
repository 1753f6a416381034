"""Command-line interface: ``python -m chatterlens <command>``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from chatterlens.catalog import ANALYSES
from chatterlens.plans.incremental import post_merges, profile_merges, tweet_merges
from chatterlens.plans.incremental.loads import get_applied_dates, backfill
from chatterlens.plans.reports.runner import (
    DEFAULT_JOBS,
    JOBS,
    ReportArguments,
    run_reports,
)
from chatterlens.session import build_session
from chatterlens.sources.parameters import load_search_terms
from chatterlens.sources.profiles import load_profiles
from chatterlens.sources.tables import LINE_SCHEMA, check_input
from chatterlens.storage.files import SharedPath
from chatterlens.streaming import activity, boards, counts, landing, replies
from chatterlens.streaming.arrivals import watch_folder
from chatterlens.streaming.jobs import StreamJob

MERGES = {
    "current_profiles": profile_merges.merge_current_profiles,
    "location_history": profile_merges.merge_location_history,
    "current_tweets": tweet_merges.merge_current_tweets,
    "daily_activity": tweet_merges.merge_daily_activity,
    "user_totals": post_merges.merge_user_totals,
}

# Maps each stream name to its job factory and an optional side-input loader that reads from --data.
STREAMS: dict[str, tuple[Callable[..., StreamJob], Callable[..., object] | None]] = {
    "tweets": (landing.landing_job, None),
    "keyword_windows": (counts.keyword_windows_job, load_search_terms),
    "post_types": (counts.post_types_job, None),
    "user_summaries": (counts.user_summaries_job, None),
    "cohort_days": (boards.cohort_activity_job, load_profiles),
    "location_board": (boards.location_board_job, load_profiles),
    "favourites_board": (boards.favourites_board_job, None),
    "alerts": (activity.alerts_job, None),
    "sessions": (activity.sessions_job, None),
    "quick_replies": (replies.quick_replies_job, None),
}

USAGE_ERROR = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Exit with status 2 on invalid arguments, missing input or existing output."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, analysis in ANALYSES.items():
            print(f"{name}: {analysis.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chatterlens").setLevel(logging.INFO)
    try:
        arguments.action(
            build_session(arguments.master, dict(arguments.conf)), arguments
        )
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        print(f"chatterlens: {error}", file=sys.stderr)
        return USAGE_ERROR
    return 0


def _run_report_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    kwargs = {
        field.name: getattr(arguments, field.name) for field in fields(ReportArguments)
    }
    jobs = DEFAULT_JOBS if arguments.name == "all" else [arguments.name]
    _show(
        run_reports(
            spark, ReportArguments(**kwargs), arguments.output, jobs, arguments.resume
        )
    )


def _run_analyse_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    check_input(spark, arguments.data)
    if arguments.output:
        SharedPath(spark, arguments.output).require_absent()
        ANALYSES[arguments.name](spark, arguments.data).write.parquet(arguments.output)
    else:
        _show(ANALYSES[arguments.name](spark, arguments.data))


def _run_merge_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    check_input(spark, arguments.lines)
    lines = spark.read.schema(LINE_SCHEMA).parquet(*arguments.lines)
    store = backfill(lines, arguments.store, MERGES[arguments.name], arguments.loads)
    print(f"version {store.version} holds {len(get_applied_dates(store))} load dates")


def _run_stream_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    build_job, load_side_input = STREAMS[arguments.name]
    if load_side_input and not arguments.data:
        raise ValueError(f"{arguments.name} needs --data")
    check_input(spark, arguments.lines)
    side_inputs = [load_side_input(spark, arguments.data)] if load_side_input else []
    job = build_job(
        watch_folder(spark, arguments.lines, arguments.files_per_batch), *side_inputs
    )
    job.start(arguments.store, arguments.every).awaitTermination()


def _show(rows: DataFrame) -> None:
    rows.show(truncate=60)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"expected a positive number, not {text!r}")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chatterlens")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the analyses")

    report = subparsers.add_parser("report", help="write one text report, or all")
    report.set_defaults(action=_run_report_command)
    report.add_argument("name", choices=["all", *JOBS])
    report.add_argument("--output", required=True, help="gets one subfolder per report")
    report.add_argument(
        "--resume", action="store_true", help="keep the reports that are complete"
    )
    for source in ("text", "tweets", "profiles", "posts"):
        report.add_argument(
            f"--{source}", nargs="+", help="text files, folders or line tables"
        )
    report.add_argument("--word", help="the word that keyword_count looks for")
    report.add_argument("--ignore-case", dest="case_sensitive", action="store_false")
    report.add_argument(
        "--handle", help="the handle whose words user_word_count totals"
    )

    analyse = subparsers.add_parser(
        "analyse", help="run one analysis over a data folder"
    )
    analyse.set_defaults(action=_run_analyse_command)
    analyse.add_argument(
        "name", choices=ANALYSES, metavar="name", help="see the list command"
    )
    analyse.add_argument("--data", required=True, help="the folder of Parquet tables")
    analyse.add_argument(
        "--output", help="a new folder for Parquet; without it, rows are printed"
    )

    merge = subparsers.add_parser("merge", help="merge new loads into a stored table")
    merge.set_defaults(action=_run_merge_command)
    merge.add_argument("name", choices=MERGES)
    merge.add_argument(
        "--lines", required=True, nargs="+", help="the line table's Parquet paths"
    )
    merge.add_argument("--store", required=True, help="this table's own folder")
    merge.add_argument(
        "--loads",
        type=_parse_positive_int,
        default=1,
        help="steps to split a backlog into",
    )

    stream = subparsers.add_parser(
        "stream", help="keep a stored result current as lines arrive"
    )
    stream.set_defaults(action=_run_stream_command)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--lines", required=True, help="the folder where Parquet line files land"
    )
    stream.add_argument("--store", required=True, help="this stream's own folder")
    stream.add_argument(
        "--data", help="the data folder with the profiles or the search terms"
    )
    stream.add_argument("--files-per-batch", type=_parse_positive_int)
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )
    return parser
