"""Discover jobs and load their reference SQL queries."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

from sensorloom import plans

Job = Callable[..., DataFrame]

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in subpackage order."""
    module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    packages = [
        import_module(module_info.name)
        for module_info in module_infos
        if module_info.ispkg
    ]
    return {
        name: job
        for package in packages
        for name, job in vars(package).items()
        if inspect.isfunction(job)
        and job.__module__ == package.__name__
        and not name.startswith("_")
    }


def _expand_includes(sql: str) -> str:
    shared_dir = resources.files(plans) / "shared_sql"
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(
            (shared_dir / f"{match[1]}.sql").read_text("utf-8")
        ),
        sql,
    )


def load_result_sql(job: Job) -> str | None:
    """Load a job's DuckDB reference query, if any, expanding ``{{name}}`` includes from ``shared_sql``."""
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    return _expand_includes(sql_file.read_text("utf-8")) if sql_file.is_file() else None
