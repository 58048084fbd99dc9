"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. Its task code is pickled by value, so
executors need NumPy, PyArrow and `regex` installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
