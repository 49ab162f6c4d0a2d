"""Operators that prepare a text corpus for training language models.

They take document DataFrames with at least `doc_id` and `text` columns. Nothing else in the library
imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this subpackage installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
