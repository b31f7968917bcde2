"""Command-line interface with one subcommand per job."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from fractions import Fraction

from labelgrove.errors import LabelgroveError
from labelgrove.jobs.registry import Job, all_jobs
from labelgrove.plans.lineage import drop_staged
from labelgrove.session import build_session
from labelgrove.sources.outputs import Outputs

_PARSERS = {str: str, str | None: str, int: int, float: float, Fraction: Fraction}


def _add_job_subcommand(
    subparsers: argparse._SubParsersAction, name: str, job: Job
) -> None:
    """Add a subcommand built from the job's signature. Parameters without a default become positional arguments."""
    description = inspect.getdoc(job).replace("``", "")
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    parser.add_argument(
        "--output-dir", help="folder for the job's tables and for the table 'result'"
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.annotation not in _PARSERS or parameter.name == "output_dir":
            continue
        arg_type = _PARSERS[parameter.annotation]
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job, write its result if an output directory is given, and show the first rows."""
    jobs = jobs or all_jobs()
    parser = argparse.ArgumentParser(
        prog="labelgrove", description="Classify labelled tables on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        _add_job_subcommand(subparsers, name, job)
    args = vars(parser.parse_args(argv))

    job = jobs[args["job"]]
    spark = build_session()
    spark.sparkContext.setLogLevel("WARN")
    try:
        job_arg_names = args.keys() & inspect.signature(job).parameters.keys()
        result = job(spark, **{name: args[name] for name in job_arg_names})
        if args["output_dir"]:
            result = Outputs(spark, args["output_dir"]).write("result", result)
        result.show(truncate=80)
    except LabelgroveError as error:
        parser.exit(1, f"labelgrove: {error}\n")
    finally:
        drop_staged(spark)
