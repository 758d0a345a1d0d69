"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = tuple(
    f"ladlehouse.{name}"
    for name in ("jobs", "quality", "reports", "streaming", "models")
)


def find_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions that take `spark` and `folder` first and return a DataFrame."""
    jobs = {}
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs.update(
                inspect.getmembers(importlib.import_module(module.name), _is_job)
            )
    return jobs


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or not member.__module__.startswith(
        _JOB_PACKAGES
    ):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "folder"]
    return (
        has_job_params
        and signature.return_annotation == "DataFrame"
        and not member.__name__.startswith("_")
    )
