"""Operators that prepare a corpus for training language models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need Flyleaf installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
