"""Small NumPy routines that run inside tasks, on one bounded block of rows at a time."""

import sys

from pyspark import cloudpickle

# The routines travel with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
