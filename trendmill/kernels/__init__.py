"""Routines that run inside Spark tasks, for operations with no Spark built-in.

They import nothing else from the library and are pickled by value with the calling task, so
executors need only NumPy, pandas and PyArrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
