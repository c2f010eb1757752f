"""Operators that turn a raw text corpus into training data for language models.

Nothing else in needscope depends on this package. Unlike the rest, it runs Python on the executors. Its task
code is pickled by value, so executors need the third-party libraries but do not need needscope installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
