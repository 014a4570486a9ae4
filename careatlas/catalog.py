"""Discovery and introspection of the jobs that run on a data folder."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from careatlas import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public ``plans`` and ``streaming`` functions that take ``spark`` and ``data_dir``, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def options(job: Job) -> dict[str, object]:
    """Return the job's parameters and their defaults, excluding ``spark``, ``data_dir`` and ``out_dir``."""
    parameters = inspect.signature(job).parameters
    return {
        name: parameter.default
        for name, parameter in list(parameters.items())[2:]
        if name != "out_dir"
    }


def writes_output(job: Job) -> bool:
    """Return whether the job takes an ``out_dir`` to write its own tables or exports."""
    return "out_dir" in inspect.signature(job).parameters
