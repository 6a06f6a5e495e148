"""Pre-match analytics for head-to-head contests on PySpark: cleaning, player histories and outcome models."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
