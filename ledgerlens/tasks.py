"""Shipping task-side Python code to executors.

A few steps run Python inside Spark tasks (workbook decoding, PDF rendering,
model calls).  Their functions live in this package, which executors may not
have installed; registering a module for by-value pickling makes Spark send
the function bodies with the job instead of a module reference.  Installing
the package on executors (or ``--py-files``) works too and is then simply
not needed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the named (already imported) module's functions by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
