"""Declarative validation definitions: conditions, rules, suites and the suite catalog."""
