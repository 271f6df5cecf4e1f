"""Preparing text corpora for language-model training.

Every operator takes a DataFrame and returns one; the functions taking
``(spark, data_dir)`` apply an operator to a whole stored table.
"""

import sys

from pyspark import cloudpickle

# Executors get this package's functions with the task, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
