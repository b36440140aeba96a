"""Preparation of text and embedding tables for language-model training.

Each module holds one operation as functions over DataFrames, and a ``run_*`` job that
applies it to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's code with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
