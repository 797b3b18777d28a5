"""Strikelens: risk screening of listed options for any number of underlyings, on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run in Python workers are serialized with their tasks
# and the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
