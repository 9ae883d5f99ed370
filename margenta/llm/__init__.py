"""Preparing text corpora for language-model training: filtering, deduplication, mixing, packing and encoding."""

import sys

from pyspark import cloudpickle

# Functions of this package reach the executors by value, so these need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
