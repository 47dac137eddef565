"""Operators that prepare text corpora for training language models.

Each module contains one DataFrame operator, or the NumPy and byte-level code that its tasks run.
``queries`` applies the operators to a directory of tables. Nothing else in the library depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
