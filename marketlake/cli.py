"""Command-line interface: `python -m marketlake JOB --data DIR --lake DIR`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from marketlake.catalog import get_jobs
from marketlake.session import build_session


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# argparse options for job parameters, keyed by type annotation. Other types can only be passed from Python.
_OPTIONS = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "datetime": {"type": _parse_timestamp, "metavar": "ISO_TIME"},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
    "Mapping[str, str]": {"type": json.loads, "metavar": "JSON"},
    "Sequence[tuple[str, float, float]]": {"type": json.loads, "metavar": "JSON"},
    "Sequence[tuple[int, str, str, str]]": {"type": json.loads, "metavar": "JSON"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketlake", description="Run one job and show its result."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in get_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, metavar="DIR", help="folder of the input tables"
        )
        subparser.add_argument(
            "--lake",
            metavar="DIR",
            help="folder of the written tables; without it, a dry run",
        )
        subparser.add_argument(
            "--output",
            metavar="DIR",
            help="new folder for the result, instead of showing its top",
        )
        for parameter in inspect.signature(job).parameters.values():
            option = _OPTIONS.get(parameter.annotation.removesuffix(" | None"))
            if option and parameter.kind is parameter.KEYWORD_ONLY:
                default = (
                    datetime.now(UTC)
                    if parameter.name == "run_time"
                    else parameter.default
                )
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, default=default, help="default: %(default)s", **option
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parameters = vars(build_parser().parse_args(argv))
    job, data_dir, lake_dir, output_dir = (
        parameters.pop(name) for name in ("job", "data", "lake", "output")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("marketlake").setLevel(logging.INFO)
    result_df = job(build_session(), data_dir, lake_dir, **parameters)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=60)
