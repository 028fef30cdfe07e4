"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames, with the job
that applies it to a folder of exported tables at the end.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks are sent with their code, so executors need NumPy, Arrow
# and the tokenizer libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
