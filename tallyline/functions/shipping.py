"""Sending this package's Python functions to executors that do not have it installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to Python workers."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
