"""Validate the file specified by a run configuration and write its report."""

import logging

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators import reports
from plumbline.operators.outcomes import ValueLists
from plumbline.operators.verify import verify
from plumbline.plans.catalog import suite_named
from plumbline.sources.csv_parts import read_delivery
from plumbline.sources.files import logged_failure, write_file, write_summary
from plumbline.sources.run_config import CLUSTER_ROOT, RunConfig
from plumbline.sources.workspace import materialize

log = logging.getLogger(__name__)


def validate_file(
    spark: SparkSession,
    configuration: str,
    value_lists: ValueLists | None = None,
    *,
    local_root: str | None = None,
    cluster_root: str = CLUSTER_ROOT,
    with_summary: bool = False,
) -> DataFrame:
    """Validate the CSV file specified by a JSON run configuration, and overwrite the report next to it.

    Returns one result row per rule. Rule failures are reported and never raise; invalid
    configuration and I/O errors do raise. A file without data rows is skipped: nothing is written
    and the result is empty. ``with_summary`` also writes the logged summary to a file.

    The input may be a directory of part files, each with its own header. If any part is missing a
    column, all rules fail. An unclosed quote is a read error.
    """
    with logged_failure("use the run configuration"):
        config = RunConfig.from_json(configuration)
        suite = suite_named(config.file_name)
        paths = config.paths(local_root, cluster_root)

    log.info("Verifying %s at %s", suite.name, paths.input)
    rows = read_delivery(spark, paths.input)
    results = verify(rows, suite, value_lists)
    with logged_failure(f"verify {paths.input}"):
        if rows.isEmpty():
            log.info("Verification skipped: %s has no rows", paths.input)
            return results.limit(0)
        # The file is parsed only once, so materialize the small result set rather than the input.
        results = materialize(results)

    log.info(
        "Results for %s:\n%s",
        suite.name,
        reports.build_summary_text(results).first().summary,
    )
    write_file(reports.report(results), paths.report)
    if with_summary:
        write_summary(reports.build_summary_lines(results), paths.summary)
    return results
