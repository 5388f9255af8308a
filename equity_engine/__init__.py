"""Ingest company statements and share prices, train a price network and forecast, all on Spark."""

import sys

from pyspark import cloudpickle

# Serialize the few functions that run in Python workers by value, so executors need
# NumPy and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
