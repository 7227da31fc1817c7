"""Operators that prepare a text corpus for training language models.

Each operator selects only the columns it needs, so other input columns can't collide with its own.
The ``keep_`` and ``drop_`` functions preserve the input schema and can be chained.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
