"""Making the Python functions that run inside Spark tasks self-contained.

Functions of the modules registered here are serialized by value, so executors do not
need this package installed: only pandas and pyarrow, which PySpark's Arrow path needs
anyway.
"""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
