"""Run one job from the command line: ``python -m cohortloom JOB INPUT_FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from cohortloom.plans import (
    cohorts,
    comparisons,
    explanations,
    features,
    forest_studies,
    ingest,
    model_checks,
    own_tables,
    profiling,
    releases,
    sampling,
    similar_cases,
    single_fits,
    study_run,
    study_scores,
    submissions,
    visit_scoring,
    workspaces,
)
from cohortloom.session import build_session
from cohortloom.sources.tables import Outputs
from cohortloom.streaming import submission_streams, upload_streams

JOB_MODULES = (
    ingest,
    cohorts,
    profiling,
    features,
    sampling,
    single_fits,
    similar_cases,
    forest_studies,
    comparisons,
    own_tables,
    releases,
    study_run,
    model_checks,
    explanations,
    submissions,
    visit_scoring,
    study_scores,
    workspaces,
    submission_streams,
    upload_streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that take ``spark`` and ``data_dir`` and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def _get_job_params(job: Callable[..., DataFrame]) -> dict[str, int | str]:
    """Return the job-specific parameters, such as ``runs`` and ``depth``, with their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if isinstance(parameter.default, int | str)
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortloom", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        job_parser = subparsers.add_parser(
            name,
            help=job.__doc__.splitlines()[0].replace("%", "%%"),
            description=job.__doc__,
        )
        job_parser.add_argument("data_dir", help="folder of the input tables")
        job_parser.add_argument(
            "--output", help="folder for the job's files and its result"
        )
        job_parser.add_argument(
            "--master", help="Spark master URL, unless spark-submit sets it"
        )
        job_parser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for param, default in _get_job_params(job).items():
            kwargs = (
                {"action": "store_true"}
                if default is False
                else {"type": type(default), "default": default}
            )
            job_parser.add_argument(f"--{param}", **kwargs, help=f"default: {default}")
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run a job and print its result, also writing it under ``results/`` if ``--output`` is set."""
    args = _build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortloom").setLevel(logging.INFO)
    spark = build_session(args.master)
    job = discover_jobs(modules)[args.job]
    writes_files = "output_dir" in inspect.signature(job).parameters
    job_params = {param: getattr(args, param) for param in _get_job_params(job)}
    result_df = job(
        spark, args.data_dir, *([args.output] if writes_files else []), **job_params
    )
    if args.output:
        result_df = Outputs(spark, args.output).write(f"results/{args.job}", result_df)
    result_df.show(args.show)


if __name__ == "__main__":
    main()
