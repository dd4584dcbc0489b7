"""Discovery of this package's jobs and the tables they maintain."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from basketline import plans, streaming
from basketline.plans.sync.reports import DATASETS
from basketline.sources.store import Table

Job = Callable[..., DataFrame]


def _iter_module_members() -> Iterator[tuple[str, object]]:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            yield from inspect.getmembers(importlib.import_module(module_info.name))


def discover_jobs() -> dict[str, Job]:
    """Return all public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: member
        for name, member in _iter_module_members()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_tables() -> dict[str, Table]:
    """Return all tables declared by job modules or report datasets, keyed by name."""
    tables = [
        member for _, member in _iter_module_members() if isinstance(member, Table)
    ]
    return {
        table.name: table
        for table in (*tables, *(dataset.table for dataset in DATASETS))
    }
