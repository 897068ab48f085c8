"""Discovery and settings parsing for the jobs that run on a dataset directory."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from importlib import import_module
from typing import get_type_hints

from pyspark.sql import DataFrame

from tallystar import plans, streaming

#: String parsers for job settings, keyed by the parameter's type annotation.
_SETTING_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence[datetime]: lambda text: [
        datetime.fromisoformat(part) for part in text.split(",")
    ],
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions under ``plans`` and ``streaming`` whose first parameters are ``(spark, data_dir)``."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                if not name.startswith("_") and parameters[:2] == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


def get_job_settings(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return the job parameters that can be parsed from strings, such as cut-off dates and limits, with defaults."""
    type_hints = get_type_hints(job)
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if type_hints[parameter.name] in _SETTING_PARSERS
    }


def parse_settings(
    job: Callable[..., DataFrame], raw_settings: Mapping[str, str]
) -> dict[str, object]:
    """Parse string settings into keyword arguments for a job. See :func:`get_job_settings` for the valid names."""
    supported_settings = get_job_settings(job)
    type_hints = get_type_hints(job)
    if unknown := sorted(set(raw_settings).difference(supported_settings)):
        raise ValueError(
            f"{job.__name__} has no setting {', '.join(unknown)}; it has {', '.join(supported_settings) or 'none'}"
        )
    return {
        name: _SETTING_PARSERS[type_hints[name]](raw_value)
        for name, raw_value in raw_settings.items()
    }
