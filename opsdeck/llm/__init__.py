"""Operators that turn raw web text into training data.

Their functions travel to the executors with each job, so a cluster needs no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
