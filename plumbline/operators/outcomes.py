"""Testing rows against rules.

A row's outcomes are packed into bit masks, so that eight bytes stand in for the tested columns in
every later shuffle. A rule has two bits in its mask: one is set if the row breaks it, the other
if the rule doesn't cover the row. Neither is set if the row matches.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plumbline.functions.results import with_pushdown_barrier
from plumbline.functions.text import unique_column_name
from plumbline.operators.joins import ValueList
from plumbline.operators.lenient import with_non_ansi_column
from plumbline.operators.readings import bind_column_refs, can_resolve, resolve_field
from plumbline.plans.conditions import ParseMode, ColumnRef
from plumbline.plans.rules import Rule

# The lists that rules name, supplied as tables.
ValueLists = Mapping[str, ValueList]

RULES_PER_MASK = 31
MASK_PREFIX = "_outcomes_"

_MISSING_COLUMN_ERRORS = ("UNRESOLVED_COLUMN", "AMBIGUOUS_REFERENCE", "FIELD_NOT_FOUND")


def with_outcome_masks(
    rows: DataFrame,
    rules: Sequence[Rule | None],
    lists: ValueLists | None = None,
    *,
    like: DataFrame | None = None,
    masks: str = MASK_PREFIX,
) -> DataFrame:
    """Add the :func:`mask_columns`, whose names begin with ``masks``. Rules given as None are skipped.

    ``rows`` may be a stream; for ``like`` see :meth:`plumbline.operators.joins.Lookup.join`.
    """
    blank = rows.selectExpr(
        "*", *[f"0L AS {mask}" for mask in mask_columns(rules, masks)]
    )
    return update_outcome_masks(
        blank, rules, lists, like=rows if like is None else like, masks=masks
    )


def update_outcome_masks(
    rows: DataFrame,
    rules: Sequence[Rule | None],
    lists: ValueLists | None,
    *,
    like: DataFrame,
    masks: str,
) -> DataFrame:
    """Set the bits of further rules in the masks that the rows already have."""
    uses = Counter(reading for rule in rules if rule for reading in rule.readings)
    listed = [reading for reading in uses if reading.kind is ParseMode.LISTED]
    scoped = [
        reading
        for rule in rules
        if rule and rule.scope
        for reading in rule.condition.readings
    ]
    read, sql_of = bind_column_refs(
        rows,
        [reading for reading in uses if reading not in listed],
        seldom_needed=[reading for reading in scoped if uses[reading] == 1],
    )

    # Rules without a list come first, so that the joins needn't carry their columns.
    tested = _set_mask_bits(
        read,
        [rule if rule and not rule.list_names else None for rule in rules],
        sql_of,
        masks,
    )
    flags = {
        reading: unique_column_name(f"_listed_{at}", rows.columns)
        for at, reading in enumerate(listed)
    }
    for reading, flag in flags.items():
        if reading.list_name not in (lists or {}):
            raise ValueError(f"The rules need the list {reading.list_name!r}")
        tested = lists[reading.list_name].mark(
            tested, resolve_field(rows, reading).name, flag, like=like
        )
    tested = _set_mask_bits(
        tested,
        [rule if rule and rule.list_names else None for rule in rules],
        sql_of | flags,
        masks,
    )
    return tested.drop(*read.columns[len(rows.columns) :], *flags.values())


def with_violation_mask(
    rows: DataFrame,
    rules: Sequence[Rule | None],
    lists: ValueLists | None = None,
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``broken``: a bigint in which bit ``rule_no`` is set for each rule that the row breaks."""
    if len(rules) > 2 * RULES_PER_MASK:
        raise ValueError(
            f"One bigint holds at most {2 * RULES_PER_MASK} rules, not {len(rules)}"
        )
    masks = mask_columns(rules)
    parts = [
        f"shiftleft({mask} & {2**RULES_PER_MASK - 1}, {at * RULES_PER_MASK})"
        for at, mask in enumerate(masks)
    ]
    return (
        with_outcome_masks(rows, rules, lists, like=like)
        .withColumn("broken", expr(" | ".join(parts)))
        .drop(*masks)
    )


def mask_columns(rules: Sequence[Rule | None], masks: str = MASK_PREFIX) -> list[str]:
    """The names of the columns that hold a row's outcomes."""
    return [
        _bits(rule_no, masks)[0] for rule_no in range(0, len(rules), RULES_PER_MASK)
    ]


def covers_sql(rule_no: int, masks: str = MASK_PREFIX) -> str:
    """SQL on the masks that tells whether a rule covers the row."""
    mask, _, uncovered = _bits(rule_no, masks)
    return f"{mask} & {uncovered}L = 0"


def matches_sql(rule_no: int, masks: str = MASK_PREFIX) -> str:
    """SQL on the masks that tells whether a rule covers the row and the row matches."""
    mask, broken, uncovered = _bits(rule_no, masks)
    return f"{mask} & {broken | uncovered}L = 0"


def can_evaluate(rows: DataFrame, rule: Rule) -> bool:
    """Whether the table has, exactly once, every column that the rule needs. No job is run."""
    if not all(can_resolve(rows, reading) for reading in rule.readings):
        return False
    for sql in rule.free_sql:
        try:
            rows.selectExpr(sql)
        except AnalysisException as error:
            if (error.getCondition() or "").startswith(_MISSING_COLUMN_ERRORS):
                return False
    return True


def _bits(rule_no: int, masks: str) -> tuple[str, int, int]:
    """A rule's mask column, and the bits in it that mean broken and not covered."""
    index, position = divmod(rule_no, RULES_PER_MASK)
    return f"{masks}{index}", 1 << position, 1 << (RULES_PER_MASK + position)


def _set_mask_bits(
    rows: DataFrame,
    rules: Sequence[Rule | None],
    sql_of: Mapping[ColumnRef, str],
    masks: str,
) -> DataFrame:
    """Set the bits of these rules in the masks."""
    terms = defaultdict(list)
    for rule_no, rule in enumerate(rules):
        if rule:
            mask, broken, uncovered = _bits(rule_no, masks)
            bits = f"IF({rule.condition.bound_sql(sql_of)}, 0L, {broken}L)"
            terms[mask].append(
                f"IF({rule.scope.bound_sql(sql_of)}, {bits}, {uncovered}L)"
                if rule.scope
                else bits
            )
    has_free_sql = any(rule and rule.free_sql for rule in rules)
    for mask, bits in terms.items():
        outcomes = " | ".join([mask, *bits])
        working = f"{mask}_lenient"
        if has_free_sql:
            rows = with_non_ansi_column(rows, working, outcomes)
            outcomes = working
        rows = rows.withColumn(mask, with_pushdown_barrier(expr(outcomes))).drop(
            working
        )
    return rows
