"""NumPy kernels that run inside Spark tasks on batches whose size is bounded upstream.

They are pickled by value, so this package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
