"""Command-line interface: ``python -m orderloom JOB SOURCE [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from orderloom.audits import drills as audit_drills
from orderloom.audits import jobs as audit_jobs
from orderloom.cluster.session import build_session
from orderloom.export import drills as export_drills
from orderloom.export import jobs as export_jobs
from orderloom.ledger import jobs as ledger_jobs
from orderloom.models import jobs as model_jobs
from orderloom.plans import jobs as plan_jobs
from orderloom.profiles import PROFILES, StoreProfile
from orderloom.reports import jobs as report_jobs
from orderloom.streaming import drills as streaming_drills
from orderloom.streaming import jobs as streaming_jobs

Job = Callable[..., DataFrame]

JOB_MODULES = (
    export_jobs,
    export_drills,
    plan_jobs,
    ledger_jobs,
    audit_jobs,
    audit_drills,
    report_jobs,
    model_jobs,
    streaming_jobs,
    streaming_drills,
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and either show its result or write it as Parquet."""
    options = vars(_build_parser().parse_args(argv))
    job = discover_jobs()[options.pop("job")]
    result_path = options.pop("result", None)
    logging.basicConfig()
    logging.getLogger("orderloom").setLevel(logging.INFO)
    df = job(build_session(), **options)
    if result_path is None:
        df.show()
    else:
        df.write.parquet(result_path)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    options = {
        "output": {
            "help": "folder to publish into (default: a new one in the shared folder)"
        },
        "archive": {"help": "the archive whose committed ledger counts"},
        "run": {"help": "the name of a run, such as 250101-06-00-00"},
        "profile": {"type": _profile, "help": f"the store: {' or '.join(PROFILES)}"},
        "run_time": {
            "type": datetime.fromisoformat,
            "default": datetime.now().replace(microsecond=0),
            "help": "the shop's wall-clock time (default: now)",
        },
        "cut_over": {
            "type": datetime.fromisoformat,
            "required": True,
            "help": "the time of the first run that took the old exporter's place",
        },
        "accounts": {"help": "a Parquet table with the customer_id of each account"},
        "cutoff": {
            "type": date.fromisoformat,
            "help": "learn only from orders before this day",
        },
        "currency": {"help": "count only orders in this currency"},
    }
    parser = argparse.ArgumentParser(prog="orderloom")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "source", help="the shop's folder, or the one that the job names"
        )
        subparser.add_argument(
            "--result", help="new folder for the returned rows, as Parquet"
        )
        for option, parameter in inspect.signature(job).parameters.items():
            if option in options:
                flag = "--" + option.replace("_", "-")
                required = {"required": parameter.default is parameter.empty}
                subparser.add_argument(flag, **(required | options[option]))
    return parser


def _profile(code: str) -> StoreProfile:
    if code not in PROFILES:
        raise argparse.ArgumentTypeError(f"unknown store {code!r}")
    return PROFILES[code]
