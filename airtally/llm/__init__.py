"""Operators that turn a text corpus into training data for language models.

Nothing else in airtally imports this package. Its task code is pickled by value, so executors
need NumPy, PyArrow and tokenizers, but do not need airtally installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
