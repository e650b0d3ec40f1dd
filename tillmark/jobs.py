"""Job discovery. A job is a public function that takes a session and an input location and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "plans",
    "staging",
    "marts",
    "metrics",
    "quality",
    "reports",
    "billing",
    "streaming",
    "learning",
)

# Accepted names for a job's input parameter, which points to raw tables or to stored build output.
_INPUT_PARAMETERS = ("source", "target", "production")


@cache
def all_jobs(packages: tuple[str, ...] = _JOB_PACKAGES) -> dict[str, Job]:
    """Discover the jobs in the given subpackages and return them by name. New jobs need no registration."""
    jobs: dict[str, Job] = {}
    for name in packages:
        package = importlib.import_module(f"tillmark.{name}")
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs |= {
                key: value
                for key, value in members.items()
                if _is_job(value, module_info.name)
            }
    return jobs


def _is_job(value: object, module_name: str) -> bool:
    return (
        inspect.isfunction(value)
        and value.__module__ == module_name
        and not value.__name__.startswith("_")
        and list(inspect.signature(value).parameters)[:2]
        in [["spark", name] for name in _INPUT_PARAMETERS]
        and inspect.signature(value).return_annotation is DataFrame
    )
