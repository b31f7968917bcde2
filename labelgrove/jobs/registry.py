"""Registry of the jobs available from the CLI."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from labelgrove import jobs

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    for module in pkgutil.iter_modules(jobs.__path__, prefix=f"{jobs.__name__}."):
        if not module.name.endswith("_sql"):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
