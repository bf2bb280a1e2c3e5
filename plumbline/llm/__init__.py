"""Operators that prepare a text corpus for training language models.

Each module implements one operator and documents how it is distributed across a cluster; ``queries``
binds the operators to stored tables. Nothing else in the library depends on this package.
"""
