"""Rules that users declare as rows of a table instead of writing code."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Row

from plumbline.functions.text import fold_name
from plumbline.plans import conditions
from plumbline.plans.conditions import Condition
from plumbline.plans.rules import Rule

# Maps each rule kind to its condition factory and the declaration fields passed after the column name.
RULE_KINDS: dict[str, tuple[Callable[..., Condition], tuple[str, ...]]] = {
    "complete": (conditions.not_null, ()),
    "listed": (conditions.in_list, ("list_name",)),
    "upper": (conditions.upper_case, ()),
    "trimmed": (conditions.trimmed, ()),
    "blank": (conditions.blank, ()),
    "absent": (conditions.is_null, ()),
    "range": (conditions.between, ("low", "high")),
    "whole_range": (conditions.whole_between, ("low", "high")),
    "equal": (conditions.equal_number, ("low",)),
    "non_negative": (conditions.not_negative, ()),
    "positive": (conditions.positive, ()),
}


def parse_rule_declaration(
    declaration: Row,
    string_columns: Sequence[str],
    inline_lists: Mapping[str, Sequence[str]],
) -> Rule | None:
    """Parse a row of ``check_rules`` into a rule, or return None if it is invalid.

    A declaration is invalid if its kind is unknown, a required argument is null, or it references
    a column that isn't in ``string_columns``. Lists in ``inline_lists`` are inlined into the
    condition; any other list must be supplied as a lookup table at run time.
    """
    if declaration.kind not in RULE_KINDS:
        return None
    build_condition, fields = RULE_KINDS[declaration.kind]
    arguments = [declaration[field] for field in fields]
    columns = {
        fold_name(name)
        for name in (declaration.column_name, declaration.where_column)
        if name is not None
    }
    if None in arguments or not columns <= {fold_name(name) for name in string_columns}:
        return None

    if declaration.kind == "listed" and declaration.list_name in inline_lists:
        condition = conditions.one_of(
            declaration.column_name, inline_lists[declaration.list_name]
        )
    else:
        condition = build_condition(declaration.column_name, *arguments)
    rule = Rule(f"{declaration.column_name} {declaration.kind}", condition)
    if declaration.where_column is not None:
        rule = rule.where(
            conditions.equal_text(declaration.where_column, declaration.where_value)
        )
    return (
        rule
        if declaration.min_percent is None
        else rule.at_least(declaration.min_percent)
    )
