"""Plumbline: rule-based verification and comparison of large tables on Spark."""

from plumbline.jobs.validation.file_job import validate_file
from plumbline.operators.columns import (
    apply_to_columns,
    normalize,
    round_columns,
    trim_columns,
)
from plumbline.operators.compare import (
    column_is_equal,
    compare_as,
    compare_tables,
    differences,
)
from plumbline.operators.joins import ValueList
from plumbline.operators.verify import verify
from plumbline.plans import conditions
from plumbline.plans.catalog import register_suite, suite_for_file, suite_named
from plumbline.plans.rules import (
    Check,
    Rule,
    Suite,
    complete,
    contained_in,
    contained_in_list,
    non_negative,
    satisfies,
)

__all__ = [
    "Check",
    "Rule",
    "Suite",
    "ValueList",
    "apply_to_columns",
    "column_is_equal",
    "compare_as",
    "compare_tables",
    "complete",
    "conditions",
    "contained_in",
    "contained_in_list",
    "differences",
    "non_negative",
    "normalize",
    "register_suite",
    "round_columns",
    "satisfies",
    "suite_for_file",
    "suite_named",
    "trim_columns",
    "validate_file",
    "verify",
]
