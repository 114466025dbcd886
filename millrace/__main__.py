"""Run a job from the command line: ``python -m millrace JOB DATA_DIR [NAME=VALUE ...]``."""

import argparse
import importlib
import inspect
import json
import pkgutil
import re
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from millrace import plans

JobRegistry = dict[str, Callable[..., DataFrame]]


def collect_jobs(modules: Iterable[ModuleType]) -> JobRegistry:
    """Return the modules' public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def find_jobs() -> JobRegistry:
    """Discover all jobs in the ``plans`` package."""
    module_names = (
        module_info.name
        for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    )
    return collect_jobs(
        importlib.import_module(name)
        for name in module_names
        if not name.endswith(".inputs")
    )


def _parse_timestamps(value):
    if isinstance(value, list):
        return [_parse_timestamps(item) for item in value]
    if not (
        isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d([T ]\d.*)?", value)
    ):
        return value
    if len(value) == len("yyyy-mm-dd"):
        return date.fromisoformat(value)
    timestamp = datetime.fromisoformat(value)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def parse_setting(setting: str) -> tuple[str, object]:
    """Parse a ``name=value`` job argument.

    Values are JSON or plain text. ISO 8601 strings are converted to dates or datetimes.
    """
    name, _, raw_value = setting.partition("=")
    try:
        return name, _parse_timestamps(json.loads(raw_value))
    except json.JSONDecodeError:
        return name, _parse_timestamps(raw_value)


def main(argv: Sequence[str] | None = None, jobs: JobRegistry | None = None) -> None:
    """List the jobs, or run one and show or save its result."""
    jobs = jobs or find_jobs()
    parser = argparse.ArgumentParser(
        prog="millrace", description="Run a job, or list them all."
    )
    parser.add_argument("job", nargs="?", choices=jobs, metavar="JOB")
    parser.add_argument("data_dir", nargs="?", help="folder of the input tables")
    parser.add_argument("settings", nargs="*", type=parse_setting, metavar="NAME=VALUE")
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result there as Parquet"
    )
    args = parser.parse_args(argv)

    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:26} {inspect.getdoc(job).splitlines()[0]}")
        return
    job = jobs[args.job]
    supported_settings = list(inspect.signature(job).parameters)[2:]
    if args.data_dir is None:
        print(
            f"{inspect.getdoc(job)}\n\nSettings: {', '.join(supported_settings) or 'none'}"
        )
        return
    if unknown_settings := dict(args.settings).keys() - supported_settings:
        parser.error(f"{args.job} has no setting {', '.join(sorted(unknown_settings))}")

    spark = SparkSession.builder.appName(f"millrace {args.job}").getOrCreate()
    result = job(spark, args.data_dir, **dict(args.settings))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
