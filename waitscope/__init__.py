"""Load, validate and analyse yearly medical wait-time indicators with PySpark."""

import sys

from pyspark import cloudpickle

from waitscope.session import build_session
from waitscope.sources.star import Star

__all__ = ["Star", "build_session"]

# Pickle by value so the few functions that run in Python workers are serialized with their
# tasks and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
