"""NumPy kernels that run inside Spark tasks on batches of bounded size.

They are pickled by value, so executors need NumPy and PyArrow but do not need this package installed.
Kernels therefore must not import from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
