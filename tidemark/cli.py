"""Command-line interface for listing jobs, running a job, and running a scenario once or on a watched directory."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from tidemark.folder import Folder
from tidemark.jobs.catalog import all_jobs
from tidemark.plans.live import LiveScenario
from tidemark.plans.runner import FAILED, resolve_settings, run_scenario
from tidemark.plans.scenarios import SCENARIOS, STREAMING
from tidemark.session import get_session
from tidemark.sources.lines import read_text_files
from tidemark.sources.streams import watch_folder, watch_text_files
from tidemark.sources.tables import LINES_SCHEMA


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 0 on success, 1 for a failed run, 2 for invalid arguments."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    try:
        return arguments.command(arguments)
    except ValueError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemark", description="Event-stream analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    job_parser = subparsers.add_parser("job", help="run a job over a folder of feeds")
    job_parser.set_defaults(command=_run_job)
    job_parser.add_argument("name", choices=all_jobs(), metavar="name")
    job_parser.add_argument("data", help="the folder that holds the job's input")
    job_parser.add_argument(
        "--output", help="where a job that writes stores its results"
    )
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=JSON",
        help="such as delay=10",
    )
    job_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )

    run_parser = subparsers.add_parser(
        "run", help="run a scenario and print its first result lines"
    )
    run_parser.set_defaults(command=_run_scenario)
    run_parser.add_argument("scenario", choices=SCENARIOS)
    source_group = run_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--text", help="inline input; without any input, the scenario's sample is used"
    )
    source_group.add_argument("--files", help="a folder of text files")
    source_group.add_argument("--table", help="a Parquet table of seq and line")
    run_parser.add_argument(
        "--mode", default=STREAMING, help="BATCH, or anything else for STREAMING"
    )
    run_parser.add_argument("--parallelism", type=int)
    run_parser.add_argument("--delay", type=int, help="the watermark delay in seconds")
    run_parser.add_argument("--output", help="where to store all result lines")

    watch_parser = subparsers.add_parser(
        "watch", help="run a scenario on the files that keep arriving in a folder"
    )
    watch_parser.set_defaults(command=_watch)
    watch_parser.add_argument("scenario", choices=SCENARIOS)
    watch_parser.add_argument("inbox", help="the folder in which files arrive")
    watch_parser.add_argument(
        "output", help="the folder for results and state; use it again to resume"
    )
    watch_parser.add_argument(
        "--parquet",
        action="store_true",
        help="the files are Parquet tables of seq and line, not text",
    )
    watch_parser.add_argument("--parallelism", type=int)
    watch_parser.add_argument(
        "--delay", type=int, help="the watermark delay in seconds"
    )
    watch_parser.add_argument(
        "--until",
        choices=["stopped", "idle", "end"],
        default="stopped",
        help="'idle' stops after the files that are there; 'end' then also releases the open windows for good",
    )
    for subparser in (run_parser, watch_parser):
        subparser.add_argument(
            "--no-event-times",
            dest="event_times",
            action="store_false",
            help="leave the list of times out of window lines, as keys that are never idle need",
        )
    return parser


def _parse_setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _get_tuning_options(
    arguments: argparse.Namespace,
) -> tuple[int | None, int | None, bool]:
    return arguments.parallelism, arguments.delay, arguments.event_times


def _list_jobs(arguments: argparse.Namespace) -> int:
    sys.stdout.write(
        "".join(
            f"{name:32}{inspect.getdoc(job).splitlines()[0]}\n"
            for name, job in all_jobs().items()
        )
    )
    return 0


def _run_job(arguments: argparse.Namespace) -> int:
    job = all_jobs()[arguments.name]
    options = dict(
        arguments.set, **({"output": arguments.output} if arguments.output else {})
    )
    supported_options = list(inspect.signature(job).parameters)[2:]
    if unknown_options := sorted(set(options) - set(supported_options)):
        raise ValueError(
            f"{arguments.name} takes no {', '.join(unknown_options)}; it takes: {', '.join(supported_options) or 'nothing'}"
        )
    job(get_session(), arguments.data, **options).show(arguments.show, truncate=80)
    return 0


def _run_scenario(arguments: argparse.Namespace) -> int:
    settings = resolve_settings(
        arguments.scenario, arguments.mode, *_get_tuning_options(arguments)
    )
    spark, source = get_session(), arguments.text
    if arguments.files:
        source = read_text_files(spark, arguments.files)
    elif arguments.table:
        source = spark.read.schema(LINES_SCHEMA).parquet(arguments.table)
    report = run_scenario(
        spark, arguments.scenario, source, output=arguments.output, **vars(settings)
    )
    if report.status == FAILED:
        print(f"{report.status}: {report.error}", file=sys.stderr)
        return 1
    for line in report.preview:
        print(line)
    print(
        f"{report.status}: {report.result_count} results in {report.output}",
        file=sys.stderr,
    )
    return 0


def _watch(arguments: argparse.Namespace) -> int:
    spark, input_dir = get_session(), arguments.inbox
    job = LiveScenario(
        Folder(spark, arguments.output),
        arguments.scenario,
        *_get_tuning_options(arguments),
    )
    stream_df = (
        watch_folder(spark, input_dir, LINES_SCHEMA)
        if arguments.parquet
        else watch_text_files(spark, input_dir)
    )
    if arguments.until == "stopped":
        job.start(stream_df).awaitTermination()
    elif arguments.until == "idle":
        job.catch_up(stream_df)
    else:
        job.run_to_end(stream_df)
    return 0
