"""Report discovery. A report is a public function in `skyledger.plans` that takes a session and a
folder of input tables and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger import plans

Report = Callable[[SparkSession, str], DataFrame]


def discover_reports() -> dict[str, Report]:
    """Scan `skyledger.plans` and return its reports by name; no registration is required."""
    reports = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module_info.name and _is_report(function):
                reports[name] = function
    return reports


def _is_report(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith(("_", "read_"))
        and list(signature.parameters)[:2] == ["spark", "folder"]
        and signature.return_annotation is DataFrame
    )
