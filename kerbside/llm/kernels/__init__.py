"""NumPy kernels that the corpus operators run inside Spark tasks on batches of bounded size.

They are pickled by value so executors do not need this package installed, and must not import from the rest of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
