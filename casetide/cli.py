"""Command-line interface: ``python -m casetide <job> <source> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date

from casetide.functions.dates import as_date
from casetide.jobs import JOBS
from casetide.operators.rules import STANDARD_RULES, RuleSet
from casetide.session import create_session
from casetide.streaming.runner import TriggerConfig


def _day(help_text: str, **kwargs) -> dict:
    def parse_date(value: str) -> date:
        try:
            return as_date(value)
        except ValueError as error:
            raise argparse.ArgumentTypeError(error) from None

    return {"type": parse_date, "metavar": "YYYY-MM-DD", "help": help_text, **kwargs}


def _int_option(help_text: str, **kwargs) -> dict:
    return {"type": int, "metavar": "N", "help": help_text, **kwargs}


# Job parameters listed here are exposed as CLI options.
OPTIONS = {
    "output": {"required": True, "help": "the folder for the job's tables and state"},
    "run_date": _day("the day of the run; today unless given"),
    "run_dates": _day("the days of the runs", nargs="+"),
    "stopped_dates": _day("the runs to stop and start again, as a drill", nargs="*"),
    "date_from": _day("the first case date"),
    "date_to": _day("the day at whose 00:00 the range ends"),
    "as_of": _day("use only what was known at the start of this day"),
    "first_day": _day("the first day of the overview"),
    "last_day": _day("the last day of the overview"),
    "first_week": _day("rebuild only the weeks that end from this day on"),
    "last_week": _day("rebuild only the weeks that end by this day"),
    "hold_out_from": _day("learn only from the cases before this day"),
    "workbook": {
        "action": argparse.BooleanOptionalAction,
        "help": "write the report for Excel",
    },
    "stored_rules": {
        "action": "store_true",
        "help": "use the source's exclusion_rules",
    },
    "ignore_case": {
        "action": "store_true",
        "help": "test the rules regardless of letter case",
    },
    "rows_per_file": _int_option("the most rows in one file"),
    "query_file": {"help": "a UTF-8 file with one Spark SQL query"},
    "database": {"help": "read the cases live from this JDBC URL or database file"},
    "store": {"help": "read the info and field rows from this store, by month"},
    "queue_name": {"help": "the queue to work on"},
    "limit": _int_option("the most elements to take"),
    "run_id": {
        "help": "a name for the run, with which starting it again takes nothing more"
    },
    "look_back_days": _int_option("how far behind the watermark to look"),
    "recheck_days": _int_option(
        "how long to judge a case again, in case its other rows come late"
    ),
    "choices": _int_option("the look-back periods to compare, in days", nargs="+"),
    "size": _int_option("the cases to draw per rule"),
    "topics": _int_option("the most topics to form"),
    "files_per_batch": _int_option("the most new files in one batch"),
    "poll_seconds": _int_option("keep running, and look for new files this often"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        "casetide", description="Reports on building cases."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "source", help="the folder with the source tables, or a store"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result there as Parquet"
        )
        for option, default in _get_job_defaults(job).items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(flag, default=default, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("casetide").setLevel(logging.INFO)

    spark = create_session()
    source = options.pop("source")
    if "poll_seconds" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("poll_seconds")
        )
    if "stored_rules" in options:
        rules = (
            RuleSet.read(spark, source)
            if options.pop("stored_rules")
            else STANDARD_RULES
        )
        options["rules"] = replace(rules, ignore_case=options.pop("ignore_case"))

    result = job(spark, source, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=60)


def _get_job_defaults(job: Callable) -> dict[str, object]:
    """Return a job's CLI option defaults. ``pace`` and ``rules`` each expand to two options."""
    defaults = {
        param.name: param.default
        for param in inspect.signature(job).parameters.values()
    }
    if "pace" in defaults:
        defaults |= asdict(defaults["pace"])
    if "rules" in defaults:
        defaults |= {"stored_rules": False, "ignore_case": False}
    if "run_date" in defaults:
        defaults["run_date"] = date.today()
    return {name: default for name, default in defaults.items() if name in OPTIONS}
