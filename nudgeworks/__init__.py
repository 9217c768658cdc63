"""Prepare data for, train, evaluate, register and serve intervention recommenders on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle functions by value so they ship with each task and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
