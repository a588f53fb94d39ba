"""Preparing text and vectors for model training.

Each module holds one operator, a function of DataFrames with its parameters
as arguments, and the job that applies it to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks that call them, so executors
# need its dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
