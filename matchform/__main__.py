"""Run one job from the command line: ``python -m matchform JOB --input FOLDER [--output FOLDER]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from matchform import plans, streaming
from matchform.session import get_session
from matchform.sources.csv_files import export_csv
from matchform.sources.stored import Output

Job = Callable[..., DataFrame]


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Find public functions that return a DataFrame and require exactly ``spark`` and ``data_dir``."""
    jobs_by_name = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            spec = inspect.getfullargspec(function)
            required = spec.args[: len(spec.args) - len(spec.defaults or ())]
            if (
                name[0] != "_"
                and required == ["spark", "data_dir"]
                and spec.annotations["return"] == "DataFrame"
            ):
                jobs_by_name[name] = function
    return jobs_by_name


def jobs() -> dict[str, Job]:
    """Return the match analytics jobs, keyed by name."""
    listings = (
        pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    return discover_jobs(
        importlib.import_module(module.name)
        for modules in listings
        for module in modules
    )


def _option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(
    argv: Sequence[str] | None = None, known: Mapping[str, Job] | None = None
) -> None:
    known = known or jobs()
    parser = argparse.ArgumentParser(
        prog="matchform",
        description="Run one job and show the first rows of its result.",
        epilog="jobs:\n"
        + "\n".join(
            f"  {name:29}{job.__doc__.splitlines()[0]}" for name, job in known.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=known, metavar="JOB")
    parser.add_argument(
        "--input",
        required=True,
        help="the folder of the input tables, or an earlier job's output",
    )
    parser.add_argument(
        "--output", help="the folder in which to store the job's tables"
    )
    parser.add_argument(
        "--csv", metavar="FOLDER", help="also export the result there as headered CSV"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_option,
        metavar="NAME=VALUE",
        help="a job option, as JSON or text",
    )
    args = parser.parse_args(argv)
    job, options = known[args.job], dict(args.set)
    accepts_output = "output" in inspect.signature(job).parameters
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("matchform").setLevel(logging.INFO)
    spark = get_session()
    result = job(
        spark, args.input, *([args.output] if accepts_output else []), **options
    )
    if args.output and not accepts_output:
        result = Output(spark, args.output, args.job).publish(**{args.job: result})
    if args.csv:
        print(f"exported to {export_csv(result, args.csv)}")
    result.show(truncate=40)


if __name__ == "__main__":
    main()
