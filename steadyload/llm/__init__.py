"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames; nothing here reads a fixed
path. The jobs in :mod:`steadyload.llm.jobs` apply them to the tables of a
data folder. The package's functions are shipped to Spark's Python workers
by value, so the workers need no copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
