"""Command-line interface: ``python -m cohortforge JOB --data-dir DIR --warehouse DIR``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import Any, get_args, get_type_hints

from cohortforge.jobs import JOBS
from cohortforge.plans.explorer.metrics import Selections
from cohortforge.plans.marts.build import DataTestError
from cohortforge.session import build_session
from cohortforge.sources.warehouse import Warehouse

# argparse settings for each supported type. Parameters of other types can only be passed from Python.
_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Selections: {"type": json.loads},
    Warehouse: {},
}
_OPTION_HELP = {
    "data_dir": "the folder of the source tables and files",
    "warehouse": "the folder of the stored tables; without it, a new one under spark.checkpoint.dir",
    "run_time": "the time that the run is recorded with (default: now, in UTC)",
    "as_of": "the time up to which silences are counted (default: now, in UTC)",
    "every": 'stay on and look for new input at this interval, such as "5 minutes"',
    "selections": 'stage selections as JSON, such as {"late": ["III", "IV"], "all": null}',
    "seed_file": "a CSV file of site labels and their codes",
    "salt": "the secret from which patient tokens are made",
    "gated": "build only from the extractions that pass the quality gate",
    "sql_schema": "the SQL schema to publish the marts in",
    "strict": "fail if a data test fails",
}

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run one job and show or save its result. Return exit code 1 if data tests fail, or 2 if input is missing."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("output")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortforge").setLevel(logging.INFO)

    spark = build_session()
    if options.get("warehouse"):
        options["warehouse"] = Warehouse(spark, options["warehouse"])
    try:
        result_df = job(spark, **options)
    except DataTestError as error:
        log.error("Data tests failed: %s", error)
        return 1
    except FileNotFoundError as error:
        log.error("%s", error)
        return 2
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(rows_to_show)
    return 0


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="cohortforge", description="Run one Spark job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--output",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to show (default: 20)"
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        param_type = (
            get_args(type_hints[name])[0]
            if isinstance(type_hints[name], UnionType)
            else type_hints[name]
        )
        if param_type not in _ARGPARSE_KWARGS_BY_TYPE:
            continue
        if name in ("run_time", "as_of"):
            kwargs = {"default": datetime.now(UTC).replace(tzinfo=None)}
        elif parameter.default is parameter.empty:
            kwargs = {"required": True}
        else:
            kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s" if parameter.default else None,
            }
        if name in _OPTION_HELP:
            kwargs["help"] = _OPTION_HELP[name]
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            **(kwargs | _ARGPARSE_KWARGS_BY_TYPE[param_type]),
        )
