"""Command-line interface: validate a file, compare two files, report on a delivery, or run any job by name."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.results import FAILURE
from plumbline.jobs.catalog import all_jobs, writes_output
from plumbline.jobs.intake.manifests import delivery_report
from plumbline.jobs.validation.file_job import validate_file
from plumbline.operators.compare import compare_tables
from plumbline.operators.joins import ValueList
from plumbline.sources.csv_parts import read_delivery
from plumbline.sources.files import FORMATS, read_file, write_file
from plumbline.sources.run_config import CLUSTER_ROOT
from plumbline.sources.tables import Tables
from plumbline.sources.workspace import materialize

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status. Rule failures only affect the status with ``--strict``."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("plumbline").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, job in all_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    return options.command(
        spark or SparkSession.builder.appName("plumbline").getOrCreate(), options
    )


def _read_input(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    return (
        read_delivery(spark, path)
        if file_format.lower() == "csv"
        else read_file(spark, path, file_format)
    )


def _validate(spark: SparkSession, options: argparse.Namespace) -> int:
    for module in options.suites:
        importlib.import_module(module)
    value_lists = {
        name: ValueList(_read_input(spark, path, fmt), column)
        for name, fmt, path, column in options.lists
    }
    results_df = validate_file(
        spark,
        options.configuration,
        value_lists,
        local_root=options.local_root,
        cluster_root=options.cluster_root,
        with_summary=options.summary,
    )
    return _exit_status(results_df, options.strict)


def _compare(spark: SparkSession, options: argparse.Namespace) -> int:
    left_df, right_df = (
        _read_input(spark, path, options.format)
        for path in (options.left, options.right)
    )
    results_df = materialize(
        compare_tables(left_df, right_df, options.grouping, options.numeric)
    )
    results_df.orderBy("measure").show(len(options.numeric), truncate=False)
    return _exit_status(results_df, options.strict)


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    write_file(
        delivery_report(Tables(spark, options.data_dir), options.delivery_id),
        options.report,
    )
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    job = all_jobs()[options.job]
    job_kwargs = {"output_dir": options.output_dir} if writes_output(job) else {}
    result_df = job(spark, options.data_dir, **job_kwargs)
    if options.result:
        write_file(result_df, options.result, "parquet")
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=60)
    return 0


def _exit_status(results_df: DataFrame, strict: bool) -> int:
    return int(
        strict and not results_df.where(results_df["result"] == FAILURE).isEmpty()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plumbline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    validate = subparsers.add_parser(
        "validate", help="verify a delivered CSV file and write its report"
    )
    validate.set_defaults(command=_validate)
    validate.add_argument(
        "configuration",
        help="JSON: storageAccount, storageAccountContainer, fileName, runMode",
    )
    validate.add_argument("--local-root", help="the root folder in run mode local")
    validate.add_argument(
        "--cluster-root",
        default=CLUSTER_ROOT,
        help="the root in run mode cluster (%(default)s)",
    )
    validate.add_argument(
        "--list",
        dest="lists",
        action="append",
        default=[],
        nargs=4,
        metavar=("NAME", "FORMAT", "PATH", "COLUMN"),
        help="a list of allowed values that the suite names; DISTRIBUTOR needs the list registry",
    )
    validate.add_argument(
        "--suites",
        action="append",
        default=[],
        metavar="MODULE",
        help="registers further suites",
    )
    validate.add_argument(
        "--summary", action="store_true", help="also write the tab-separated summary"
    )

    compare = subparsers.add_parser(
        "compare", help="test two files for equality after trimming and rounding"
    )
    compare.set_defaults(command=_compare)
    compare.add_argument("left")
    compare.add_argument("right")
    compare.add_argument("--format", choices=FORMATS, default="csv")
    compare.add_argument("--grouping", nargs="+", required=True, metavar="COLUMN")
    compare.add_argument("--numeric", nargs="+", required=True, metavar="COLUMN")

    for subparser in (validate, compare):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="exit with status 1 if any result is Failure",
        )

    report = subparsers.add_parser(
        "report",
        help="write the report of a loaded delivery; headings only if it is empty",
    )
    report.set_defaults(command=_report)
    report.add_argument("data_dir", help="the folder that holds <table>.parquet")
    report.add_argument("delivery_id", type=int)
    report.add_argument("report", help="the folder for the CSV file")

    run = subparsers.add_parser("run", help="run a job on a folder of tables")
    run.set_defaults(command=_run)
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("data_dir", help="the folder that holds <table>.parquet")
    run.add_argument(
        "--output-dir", help="where the job keeps the tables that it stores"
    )
    run.add_argument(
        "--result",
        help="write the whole result here as Parquet instead of showing its first rows",
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=None)
    return parser
