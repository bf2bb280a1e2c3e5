"""Generic DataFrame operators that the jobs apply to specific tables."""
