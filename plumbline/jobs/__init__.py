"""Batch jobs over the distributor and rate tables.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
output also take ``output_dir``, which defaults to a new directory in shared storage.
"""
