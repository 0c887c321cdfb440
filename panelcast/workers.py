"""Shipping Python code to executors.

Functions handed to ``mapInPandas`` and friends are pickled on the driver
and loaded in executor Python workers. Registering a module here makes its
functions travel by value, so executors need no copy of this package on
their import path.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    """Pickle ``module``'s functions by value when they are sent to executors."""
    cloudpickle.register_pickle_by_value(module)
