"""Operators that prepare a document collection for training language models.

The Python functions of this package travel to the executors with the jobs that use them,
so the package only has to be installed where the jobs are started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
