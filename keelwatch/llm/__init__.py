"""Prepare text corpora for language model training: filtering, deduplication, scoring and tokenisation.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
