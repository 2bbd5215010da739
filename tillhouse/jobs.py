"""Registry of the built-in jobs and the reference SQL for most of them.

A job is a public function whose first parameters are `spark` and `data_dir`; any others are its
settings. If its result can be expressed exactly, a NAME.sql file in the same package provides an
unoptimized reference query in DuckDB's dialect. The tests compare the two results. In these files,
`${other}` is a placeholder for the query in other.sql.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "ingest",
    "streaming",
    "maintenance",
    "quality",
    "serving",
    "analytics",
    "models",
)


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in the library, keyed by function name."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if function.__module__ == module_info.name and leading_params == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def get_job_settings(name: str) -> dict[str, object]:
    """Return a job's settings with their default values."""
    _, _, *settings = inspect.signature(all_jobs()[name]).parameters.values()
    return {setting.name: setting.default for setting in settings}


@cache
def _read_sql_files() -> dict[str, str]:
    folders = (
        resources.files(f"{__package__}.{name}") for name in ("plans", *JOB_PACKAGES)
    )
    files = (
        file
        for folder in folders
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def has_sql(name: str) -> bool:
    """Return whether the job has a reference SQL query."""
    return name in _read_sql_files()


def expand_sql(template: str) -> str:
    """Replace each `${name}` placeholder with that file's query, in parentheses."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{get_sql(match[1])})", template)


def get_sql(name: str) -> str:
    """Return the query in NAME.sql, expanded to depend only on the four raw tables."""
    return expand_sql(_read_sql_files()[name])
