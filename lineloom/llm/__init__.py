"""Preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrame to DataFrame with its own
parameters, and beside it the job that applies the operator to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the code of this package with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
