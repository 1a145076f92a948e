"""Operators that prepare text corpora for language-model training.

Spark handles partitioning, joins and aggregation; NumPy processes bounded batches of text within tasks.
Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value, so executors need NumPy, pandas and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
