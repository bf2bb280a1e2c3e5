"""The seventeen validation rules for distributor files."""

from collections.abc import Iterable

from plumbline.plans import conditions
from plumbline.plans.rules import (
    Rule,
    Suite,
    complete,
    contained_in,
    contained_in_list,
    non_negative,
    satisfies,
)

# Name of the lookup list of registered distributor IDs.
REGISTRY = "registry"

# Allowed codes in a distributor file.
STATES = ("PARIS", "INDIA", "OKLAHOMA")
GENDERS = ("M", "F")

MAX_AGE = 100
MIN_WORKING_AGE = 15


def distributor_suite(allowed_ids: Iterable[str] | None = None) -> Suite:
    """Build the DISTRIBUTOR suite. IDs are looked up in ``registry`` unless a short ``allowed_ids`` list is given."""
    id_column = "DISTIBUTOR_ID"
    id_rule = (
        contained_in_list(id_column, REGISTRY)
        if allowed_ids is None
        else contained_in(id_column, allowed_ids)
    )
    zero_salary_rule = satisfies(
        conditions.equal_number("SALARY", 0),
        f"SALARY should be zero when age < {MIN_WORKING_AGE}",
    )
    return Suite.of(
        "DISTRIBUTOR",
        [
            id_rule,
            complete(id_column),
            *_build_code_column_rules("STATE", STATES),
            *_build_code_column_rules("GENDER", GENDERS),
            satisfies(
                conditions.whole_between("AGE", 0, MAX_AGE),
                f"AGE should be between 0 and {MAX_AGE}",
            ),
            non_negative("AGE"),
            complete("AGE"),
            satisfies(conditions.trimmed("AGE"), "AGE should be Trimmed"),
            complete("SALARY"),
            non_negative("SALARY"),
            zero_salary_rule.where(conditions.integer_below("AGE", MIN_WORKING_AGE)),
        ],
    )


def _build_code_column_rules(column: str, codes: Iterable[str]) -> list[Rule]:
    # The report format labels the last two rules "STATE" for the gender column as well.
    return [
        contained_in(column, codes),
        complete(column),
        satisfies(conditions.upper_case(column), "STATE should be UpperCase"),
        satisfies(conditions.trimmed(column), "STATE should be Trimmed"),
    ]


DISTRIBUTOR = distributor_suite()
