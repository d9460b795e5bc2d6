"""Run a job from the command line: `python -m plumbline JOB --data DIR [--output DIR]`."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from plumbline.catalog import Job, discover_jobs
from plumbline.session import build_session
from plumbline.sources.store import Store

# Job parameters of these types are exposed as CLI options of the same name.
_OPTION_TYPES = {int: int, float: float, str: str, int | None: int, str | None: str}


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _add_job_subparser(subparsers, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.add_argument(
        "--data", required=True, help="the folder of the Parquet tables"
    )
    parser.add_argument(
        "--output", help="store the result and the job's other tables here"
    )
    parser.add_argument(
        "--skip-result",
        action="store_true",
        help="store only the tables that the job itself does",
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, not on a cluster"
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        kwargs = {"default": parameter.default, "help": f"default: {parameter.default}"}
        if parameter.annotation is bool:
            parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
        elif parameter.annotation in _OPTION_TYPES and parameter.name != "output_dir":
            parser.add_argument(
                flag, type=_OPTION_TYPES[parameter.annotation], **kwargs
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI for the regression jobs."""
    parser = argparse.ArgumentParser(
        "plumbline", description="Regression analytics on Spark."
    )
    run_job(parser, discover_jobs(), argv)


def run_job(
    parser: argparse.ArgumentParser,
    jobs: Mapping[str, Job],
    argv: Sequence[str] | None = None,
) -> None:
    """Run one job, optionally write its result under the job name, and show the first rows."""
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job_subparser(subparsers, name, job)

    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    data_dir = options.pop("data")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("plumbline").setLevel(logging.INFO)
    spark = build_session(options.pop("local_cores"), dict(options.pop("conf") or []))
    skip_result = options.pop("skip_result")
    if "output_dir" in inspect.signature(jobs[name]).parameters:
        options["output_dir"] = output_dir
    result_df = jobs[name](spark, data_dir, **options)
    if output_dir and not skip_result:
        result_df = Store(spark, output_dir).write(name, result_df)
    result_df.show(truncate=40)
