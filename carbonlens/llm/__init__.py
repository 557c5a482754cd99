"""Operators that prepare document collections for language-model training.

Each module holds one operator as functions over DataFrames; ``jobs`` applies
them to a folder of landed tables.  Nothing else in the library imports this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need not
# have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
