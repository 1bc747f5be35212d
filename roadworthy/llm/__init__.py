"""Preparation of text corpora for training language models: filters, deduplication, packing, archives.

Functions of this subpackage that run inside tasks are sent along with the task, so
executors need the third-party libraries but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
