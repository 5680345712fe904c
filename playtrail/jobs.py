"""Discover and configure the named jobs that run on a dataset directory.

Batch jobs and models that write tables also accept a `target`, the output warehouse directory.
Without it, their tables only last until the application ends. Any other arguments are job
settings, such as a gap or a cutoff date.
"""

import datetime as dt
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playtrail import ingest, models, plans, streaming
from playtrail.errors import InputError

DatasetJob = Callable[[SparkSession, str], DataFrame]


def discover_dataset_jobs() -> dict[str, DatasetJob]:
    """Return the `run_<name>(spark, data_dir)` functions in the job packages, keyed by `<name>`."""
    jobs = {}
    for package in (ingest, plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if name.startswith("run_") and function.__module__ == module_info.name:
                    jobs[name.removeprefix("run_")] = function
    return jobs


def get_job_settings(job: DatasetJob) -> dict[str, inspect.Parameter]:
    """Return the job's parameters after `spark` and `data_dir`, all of which have defaults."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def with_settings(job: DatasetJob, overrides: Mapping[str, str]) -> DatasetJob:
    """Return the job with setting overrides applied, parsing each as the type of its default."""
    parameters = get_job_settings(job)
    parsed_values = {}
    for name, raw_value in overrides.items():
        if name not in parameters:
            raise InputError(
                f"the job takes no {name}; it takes: {', '.join(parameters) or 'nothing'}"
            )
        try:
            parsed_values[name] = _parse_setting(parameters[name].default, raw_value)
        except (ValueError, ArithmeticError) as exc:
            raise InputError(f"{name} cannot be {raw_value}") from exc
    return partial(job, **parsed_values)


def _parse_setting(default: object, raw_value: str) -> object:
    if isinstance(default, dt.datetime):
        timestamp = dt.datetime.fromisoformat(raw_value)
        return (
            timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.timezone.utc)
        )
    if isinstance(default, dt.date):
        return dt.date.fromisoformat(raw_value)
    return raw_value if default is None else type(default)(raw_value)
