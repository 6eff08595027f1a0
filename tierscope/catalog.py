"""Discover jobs that can be run by name: public functions with the signature ``(spark, data_dir, ...)``."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from tierscope import analytics, audits, changes, models, plans, streaming

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (plans, audits, analytics, changes, streaming, models)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    return {
        job.__name__: job
        for package in _JOB_PACKAGES
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for job in iter_module_jobs(import_module(module.name))
    }


def get_job_options(job: Job) -> dict[str, object]:
    """Map the job's parameters after ``spark`` and ``data_dir`` to their defaults."""
    parameters = list(inspect.signature(job).parameters.values())
    return {parameter.name: parameter.default for parameter in parameters[2:]}


def iter_module_jobs(module: ModuleType) -> Iterator[Job]:
    """Yield the jobs defined in a module."""
    for name, member in vars(module).items():
        is_candidate = (
            inspect.isfunction(member)
            and member.__module__ == module.__name__
            and not name.startswith("_")
        )
        if is_candidate and list(inspect.signature(member).parameters)[:2] == [
            "spark",
            "data_dir",
        ]:
            yield member
