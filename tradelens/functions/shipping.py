"""Making Python code that runs inside Spark tasks available to the workers.

Functions used by pandas UDFs, ``mapInArrow`` and ``applyInPandas`` are
serialized by value, so Python workers need neither an installed copy of
this package nor shipped files.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialize the functions of ``module_name`` by value in Spark tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
