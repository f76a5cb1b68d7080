"""Command-line interface for listing built-in jobs and running jobs or workflows."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ratinglab import studies, workflows
from ratinglab.plans import (
    clustering,
    diagnostics,
    factorisation,
    genres,
    ingest,
    modelling,
    profile,
    sampling,
    streams,
    trends,
)
from ratinglab.session import build_session
from ratinglab.sources.scratch import scratch_scope
from ratinglab.sources.versions import latest_version, save_tables

_JOB_MODULES = (
    ingest,
    profile,
    genres,
    trends,
    sampling,
    modelling,
    diagnostics,
    factorisation,
    clustering,
    streams,
)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs (the public functions defined in the job modules), keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command and print the first rows of its result."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, job in find_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with scratch_scope(spark):
        _execute(spark, args).show(truncate=40)


def _execute(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "prepare":
        return workflows.prepare_snapshot(spark, args.source, args.out).read("train")
    if args.command == "report":
        return workflows.write_report(spark, args.source, args.out).read("leaderboard")
    if args.command == "study":
        return workflows.run_study(spark, args.source, args.out)
    if args.command == "mine":
        residuals = latest_version(spark, args.source).read("residuals")
        return studies.analyze_residuals(residuals, args.out).read("estimates")
    job = find_jobs()[args.job]
    job_kwargs = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    result = job(spark, args.source, **job_kwargs)
    return (
        save_tables({"rows": result}, f"{args.out}/{args.job}").read("rows")
        if args.out
        else result
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratinglab", description="Rating analytics on PySpark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made jobs")
    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job on a data folder"
    )
    run_parser.add_argument("job", choices=find_jobs(), metavar="job")
    run_parser.add_argument("source", help="folder with the input tables")
    run_parser.add_argument(
        "--out", help="folder for the result and for the tables that the job saves"
    )
    for name, source_help, command_help in (
        (
            "prepare",
            "folder of zip archives",
            "turn archives into a train and holdout snapshot",
        ),
        (
            "report",
            "snapshot folder",
            "tune, fit and score the additive model on a snapshot",
        ),
        (
            "study",
            "folder of zip archives",
            "run all five stages; start it again to resume",
        ),
        (
            "mine",
            "folder of saved residuals",
            "factorise, cluster and learn saved residuals without refitting",
        ),
    ):
        workflow_parser = subparsers.add_parser(name, help=command_help)
        workflow_parser.add_argument("source", help=source_help)
        workflow_parser.add_argument("out", help="output folder")
    return parser
