"""Registry of all jobs by name, for the CLI and schedulers."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

_JOB_PACKAGES = ("fitwright.plans", "fitwright.streaming")
_jobs: dict[str, Callable] = {}


def job(function: Callable) -> Callable:
    """Register a function taking a session and a source or inbox as a job. Return it unchanged."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable]:
    """Import the job modules and return all registered jobs, sorted by name."""
    for package in map(import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(_jobs.items()))


def batch_jobs() -> dict[str, Callable]:
    """Return the jobs that require only a SparkSession and the input table directory."""

    def is_batch_job(function: Callable) -> bool:
        parameters = inspect.signature(function).parameters.values()
        return [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "source",
        ]

    return {
        name: function
        for name, function in all_jobs().items()
        if is_batch_job(function)
    }
