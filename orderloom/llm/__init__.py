"""Prepare text corpora for language model training: cleaning, deduplication and layout.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only NumPy and Arrow, not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
