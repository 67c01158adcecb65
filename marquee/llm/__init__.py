"""Operators that prepare text corpora for training language models.

Functions that run inside tasks travel with the tasks, so executors need the
installed libraries but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
