"""Preparing text corpora for language-model training: filtering, deduplication, packing, archives."""

import sys

from pyspark import cloudpickle

# Functions of this package run in Python workers. Sent by value, they need no installed copy there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
