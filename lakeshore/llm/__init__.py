"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (or vectors) and the job that
applies it with production settings. Functions that run inside Python workers are shipped
by value, so workers need not import this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
