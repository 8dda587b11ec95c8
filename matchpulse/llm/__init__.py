"""Operators that prepare a text corpus for training: cleaning, de-duplication, mixing, packing.

Each module holds one operator as functions from DataFrames to DataFrames; ``queries``
applies them to whole tables.  Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with the tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
