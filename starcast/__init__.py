"""Spark jobs that profile movie ratings, fit rating models and evaluate their predictions."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy routines by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
