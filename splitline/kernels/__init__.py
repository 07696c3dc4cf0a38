"""Small NumPy and Arrow helpers that run inside Spark tasks on batches of bounded size.

They import nothing else from this library and are pickled by value, so executors don't need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
