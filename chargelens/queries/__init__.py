"""Entry points for all jobs and reports. Each takes a Spark session and a directory of input tables.

Jobs that write output use a new warehouse under ``spark.checkpoint.dir``. To choose the output
location, call ``chargelens.plans`` or ``chargelens.streaming`` with a ``Warehouse``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_catalog() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    catalog = {}
    for module_info in pkgutil.iter_modules(__path__):
        if not module_info.ispkg:
            module = importlib.import_module(f"{__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    catalog[name] = function
    return catalog
