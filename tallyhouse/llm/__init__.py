"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents and return it with their output columns added. Existing columns
pass through unchanged, unless an output column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with task closures and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
