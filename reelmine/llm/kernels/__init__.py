"""NumPy kernels that run inside a Spark task, each on a bounded batch of the partition's rows."""

import sys

from pyspark import cloudpickle

# Serialize the kernels into task closures so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
