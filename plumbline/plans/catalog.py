"""Registry of suites by name. Register a suite to validate a new file type."""

from plumbline.plans.distributor import DISTRIBUTOR
from plumbline.plans.rules import Suite

_suites: dict[str, Suite] = {DISTRIBUTOR.name: DISTRIBUTOR}


class UnknownSuiteError(ValueError):
    """Raised when no suite is registered for a name."""

    def __init__(self, name: str) -> None:
        super().__init__(
            f"No suite is registered for {name!r}; known are {', '.join(sorted(_suites))}"
        )


def register_suite(suite: Suite) -> Suite:
    """Register a suite under its name, raising if a different suite already uses that name."""
    if _suites.setdefault(suite.name, suite) != suite:
        raise ValueError(f"Another suite is already registered as {suite.name}")
    return suite


def suite_named(name: str) -> Suite:
    """Return the suite registered under this exact name."""
    if name not in _suites:
        raise UnknownSuiteError(name)
    return _suites[name]


def suite_for_file(file_name: str) -> Suite:
    """Return the suite whose name is a substring of ``file_name``, renamed to ``file_name`` for reporting.

    If several suites match, the one with the longest (most specific) name is used.
    """
    matches = [name for name in _suites if name in file_name]
    if not matches:
        raise UnknownSuiteError(file_name)
    return _suites[max(matches, key=len)].renamed(file_name)
