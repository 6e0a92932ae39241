"""Command-line interface: ``python -m riskloom <job> <data_dir> [options]``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from importlib import import_module
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from riskloom import plans
from riskloom.session import build_session


def find_jobs(
    modules: Iterable[str] | None = None,
) -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs in ``modules``, which defaults to the modules in ``riskloom.plans``.

    A job is a public function with the signature ``(spark, data_dir, ...) -> DataFrame``.
    """
    jobs = {}
    plan_modules = [
        m.name for m in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    for module in modules or plan_modules:
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        ):
            signature = inspect.signature(function)
            if (
                function.__module__ == module
                and not name.startswith("_")
                and list(signature.parameters)[:2] == ["spark", "data_dir"]
                and signature.return_annotation is DataFrame
            ):
                jobs[name] = function
    return jobs


def main(
    argv: Sequence[str] | None = None, modules: Iterable[str] | None = None
) -> None:
    """Run a job and either show the first rows of its result or write it to Parquet."""
    options = vars(_build_parser(find_jobs(modules)).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)

    spark = build_session(f"riskloom {job.__name__}")
    for setting in options.pop("conf"):
        spark.conf.set(*setting.split("=", 1))
    for name, parameter in inspect.signature(job).parameters.items():
        if _get_parameter_type(parameter) is DataFrame and options[name]:
            options[name] = spark.read.parquet(options[name])
    result = job(spark, **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show()


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds the input")
        subparser.add_argument(
            "--result-dir", help="a new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--conf", action="append", default=[], help="a setting, as key=value"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = _get_parameter_type(parameter)
    kwargs = {
        "type": param_type,
        "default": parameter.default,
        "help": "default: %(default)s",
    }
    if get_origin(param_type) is Sequence:
        kwargs |= {"type": get_args(param_type)[0], "nargs": "+"}
    elif param_type is bool:
        kwargs = {"action": "store_true"}
    elif param_type is DataFrame:
        kwargs = {"help": "the path of a Parquet table"}
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    if get_origin(parameter.annotation) is UnionType:
        return next(
            arg for arg in get_args(parameter.annotation) if arg is not NoneType
        )
    return parameter.annotation
