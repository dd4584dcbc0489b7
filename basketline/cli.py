"""Run one job: ``python -m basketline JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from basketline.catalog import Job, discover_jobs
from basketline.session import build_session

# Option parsers by parameter type. Parameters of other types are not exposed on the CLI.
_OPTION_TYPES = {str: str, int: int, datetime: datetime.fromisoformat}
# A scheduled run must not default to a fixed timestamp or to a new, empty target.
_REQUIRED_OPTIONS = ("as_of", "target")


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        for option_type, parse in _OPTION_TYPES.items():
            if parameter.annotation in (
                option_type,
                option_type | None,
                Sequence[option_type],
            ):
                required = parameter.name in _REQUIRED_OPTIONS
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    type=parse,
                    nargs=(
                        "+" if parameter.annotation == Sequence[option_type] else None
                    ),
                    default=parameter.default,
                    required=required,
                    help=None if required else "default: %(default)s",
                )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        prog="basketline", description="Run one warehouse job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--output", help="a new folder for the result; default: show it"
        )
        _add_job_options(subparser, job)
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job given on the command line, and write or show its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("basketline").setLevel(logging.INFO)

    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
