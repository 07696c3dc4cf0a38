"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer `doc_id` and a string `text`. All other columns are passed
through unchanged, unless overwritten by an output column of the same name.

Code in this package that runs inside tasks is pickled by value, so executors don't need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
