"""Preparing text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them with
production parameters to the tables of a folder. Operators add columns to the
rows they are given: a column of the input that has the name of an added
column is replaced, every other column is passed through.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
