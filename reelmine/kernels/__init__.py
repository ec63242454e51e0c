"""Compute kernels that run inside Spark tasks, mostly using NumPy on Arrow batches.

Kernels are pickled by value with each task, so the library does not need to be installed on the executors.
They must therefore not import from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
