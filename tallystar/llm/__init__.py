"""Operators that prepare a corpus for training language models.

Nothing else in the library depends on this package. Its tasks run NumPy and Arrow code that is pickled by value
and shipped with each job, so executors need those libraries but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
