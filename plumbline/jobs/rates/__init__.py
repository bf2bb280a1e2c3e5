"""Rate book jobs that validate a release, and compare and merge it with the next.

A *rate key* is ``book_id`` plus the five trimmed key columns. Key comparisons are null-safe, and null
is distinct from the empty string. A *series* is a rate key without its year.
"""
