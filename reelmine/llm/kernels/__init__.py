"""NumPy kernels that the corpus operators run on Arrow batches inside Spark tasks.

Kernels are pickled by value and shipped with each task, so they must not import library code outside this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
