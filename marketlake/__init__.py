"""A lakehouse for equity market data, built on PySpark DataFrames."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few NumPy routines that run inside tasks are serialised with them, and
# the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
