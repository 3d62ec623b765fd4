"""Lets Python tasks run this package's code on executors that do not have it installed.

Functions handed to ``mapInArrow`` and pandas UDFs are normally pickled by
reference, which needs the package importable on every executor.  Registering
the package for pickling by value ships the code with each task instead, so a
job works the same from a notebook, a test or ``spark-submit`` without
``--py-files``.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_done = False


def ship_package_code() -> None:
    """Pickle this package's functions by value from now on (idempotent)."""
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(sys.modules["shelflife"])
        _done = True
