"""Spark jobs that turn raw text, media and model responses into auditable decisions."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
