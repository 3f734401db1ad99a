"""Operators that prepare text corpora for training language models.

Functions that run inside tasks are sent to the executors by value, so the package has to be installed
only where the job is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
