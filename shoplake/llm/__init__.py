"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship its code with tasks. Executors need numpy and pyarrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
