"""Prepare text corpora for language-model training: filters, deduplication, scans and packing.

The operators take DataFrames; ``queries`` applies them to stored tables. The rest of the library
does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
