"""Discover the jobs that the CLI can run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from plumbline import jobs, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all public ``(spark, data_dir, ...) -> DataFrame`` functions in the job packages, keyed by name."""
    jobs_by_name = {}
    for package in (jobs, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs_by_name.update(
                inspect.getmembers(importlib.import_module(module.name), _is_job)
            )
    return dict(sorted(jobs_by_name.items()))


def writes_output(job: Job) -> bool:
    """Return whether the job takes ``output_dir``, meaning that it writes tables or files."""
    return "output_dir" in inspect.signature(job).parameters


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
