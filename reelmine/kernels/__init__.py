"""NumPy kernels that run inside Spark tasks, each on a size-bounded chunk of work."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value into task closures, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
