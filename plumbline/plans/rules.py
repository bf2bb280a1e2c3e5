"""Rules, and the checks and suites that group them."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from plumbline.plans import conditions
from plumbline.plans.conditions import Condition, ParseMode, ColumnRef

ERROR = "Error"
WARNING = "Warning"

COMPLETENESS = "Completeness"
COMPLIANCE = "Compliance"


@dataclass(frozen=True)
class Rule:
    """A condition that at least ``min_percent`` of the rows in ``scope`` must meet."""

    label: str
    condition: Condition
    scope: Condition | None = None
    min_percent: int = 100
    metric: str = COMPLIANCE

    def where(self, scope: Condition | str) -> "Rule":
        """Return a copy of this rule that applies only to rows matching ``scope``."""
        return replace(self, scope=_as_condition(scope))

    def at_least(self, percent: int) -> "Rule":
        """Return a copy of this rule that passes when at least this percentage of in-scope rows match."""
        return replace(self, min_percent=percent)

    @property
    def readings(self) -> tuple[ColumnRef, ...]:
        """The column references used by the condition and the scope."""
        return self.condition.readings + (self.scope.readings if self.scope else ())

    @property
    def list_names(self) -> tuple[str, ...]:
        """The names of the lists that must be supplied as lookup tables at run time."""
        return tuple(
            ref.list_name for ref in self.readings if ref.kind is ParseMode.LISTED
        )

    @property
    def free_sql(self) -> tuple[str, ...]:
        """The raw SQL fragments in the condition and the scope."""
        return self.condition.free_sql + (self.scope.free_sql if self.scope else ())

    @property
    def column(self) -> str | None:
        """The column that the rule validates, or None for raw SQL."""
        return self.condition.readings[0].column if self.condition.readings else None

    @property
    def subject(self) -> str:
        """The column name shown in reports: the first word of the rule's label."""
        return self.label.partition(" ")[0] or self.label

    @property
    def test_case(self) -> str:
        """The rule description shown in reports, such as ``Completeness(AGE,None)``."""
        condition_text = self.condition.wording if self.metric == COMPLIANCE else ""
        scope_text = f"Some({self.scope.wording})" if self.scope else "None"
        return f"{self.metric}({','.join(filter(None, [self.label, condition_text, scope_text]))})"

    @property
    def constraint_text(self) -> str:
        """The rule's full text, such as ``CompletenessConstraint(Completeness(AGE,None))``."""
        return f"{self.metric}Constraint({self.test_case})"


@dataclass(frozen=True)
class Check:
    """Rules that are reported under one name and share a severity."""

    name: str
    rules: Sequence[Rule]
    severity: str = ERROR

    def __post_init__(self) -> None:
        if self.severity not in (ERROR, WARNING):
            raise ValueError(
                f"Unknown severity {self.severity!r}; expected {ERROR} or {WARNING}"
            )


@dataclass(frozen=True)
class Suite:
    """All checks for one file type. A rule's ``rule_no`` is its index across all checks.

    ``grouping`` and ``numeric`` name the columns used to compare two files of this type.
    """

    name: str
    checks: Sequence[Check]
    grouping: Sequence[str] = ()
    numeric: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not self.rules:
            raise ValueError(f"Suite {self.name} has no rules")

    @classmethod
    def of(cls, name: str, rules: Iterable[Rule]) -> "Suite":
        """Create a suite with a single check of the same name."""
        return cls(name, (Check(name, tuple(rules)),))

    @property
    def rules(self) -> tuple[Rule, ...]:
        """The rules of all checks, in order."""
        return tuple(rule for check in self.checks for rule in check.rules)

    def renamed(self, name: str) -> "Suite":
        """Return a renamed copy of this suite, also renaming any check that shares the suite's name."""
        checks = [
            replace(check, name=name) if check.name == self.name else check
            for check in self.checks
        ]
        return replace(self, name=name, checks=tuple(checks))

    def compared_by(self, grouping: Iterable[str], numeric: Iterable[str]) -> "Suite":
        """Return a copy of this suite with the given grouping and numeric columns."""
        return replace(self, grouping=tuple(grouping), numeric=tuple(numeric))


def complete(column: str) -> Rule:
    """Require the column to have no nulls."""
    return Rule(column, conditions.not_null(column), metric=COMPLETENESS)


def contained_in(column: str, values: Iterable[str]) -> Rule:
    """Require every value to be null or one of the given strings."""
    values = list(values)
    return Rule(
        f"{column} contained in {','.join(values)}", conditions.one_of(column, values)
    )


def contained_in_list(column: str, list_name: str) -> Rule:
    """Require every value to be null or in a named list, supplied as a lookup table at run time."""
    return Rule(
        f"{column} contained in {list_name}", conditions.in_list(column, list_name)
    )


def non_negative(column: str) -> Rule:
    """Require the column to have no negative numbers."""
    return Rule(f"{column} is non-negative", conditions.not_negative(column))


def satisfies(condition: Condition | str, label: str) -> Rule:
    """Require every row to satisfy a condition from :mod:`plumbline.plans.conditions` or a SQL expression."""
    return Rule(label, _as_condition(condition))


def _as_condition(condition: Condition | str) -> Condition:
    return conditions.expression(condition) if isinstance(condition, str) else condition
