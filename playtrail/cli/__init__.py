"""Command-line interface with one subcommand per scheduled or manually run job."""

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from playtrail.cli import batch, streams
from playtrail.errors import InputError
from playtrail.jobs import discover_dataset_jobs, get_job_settings
from playtrail.session import build_session
from playtrail.streaming.runner import run_with_restarts

log = logging.getLogger("playtrail")


class _ListJobs(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        for name, job in sorted(discover_dataset_jobs().items()):
            settings = (
                s for s in get_job_settings(job).values() if s.default is not None
            )
            print(
                f"{name:32} {job.__doc__}",
                *(f"[{s.name}={s.default}]" for s in settings),
            )
        parser.exit()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `run` to its `(spark, args)` handler."""
    parser = argparse.ArgumentParser(
        "playtrail", description="Viewing-log analytics on Spark."
    )
    parser.add_argument(
        "--list-jobs", action=_ListJobs, nargs=0, help="describe the named jobs"
    )
    parser.set_defaults(restarts=0)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, options in {**batch.COMMANDS, **streams.COMMANDS}.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option.name, **option.details)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on missing or invalid input."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"playtrail {args.command}")
    try:
        run_with_restarts(partial(args.run, spark, args), args.restarts)
    except (FileNotFoundError, InputError) as error:
        log.error("%s", error)
        return 1
    return 0
